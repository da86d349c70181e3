"""Test corpus builders and brute-force reference implementations. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic texts covering all ASCII whitespace, whitespace lookalikes and special tokens.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "12 345 !?",
    "no\xa0break\u2003space \x1c\x85 and\0nul",
    "İstanbul STRAßE ΟΔΥΣΣΕΥΣ e\u0301 \u0301 日本語のテキスト 🙂👍🏽",
    "it's <|endoftext|> x<|startoftext|>y 'S don't",
    "a # b\na # b\n \n \na # b\r\n|<>&%$*",
)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """id kept score size taken length offset digest component label row file n_words keep_id text_hash
    row_hash start stop spans uses piece shard bucket toxic count lang_pred _metadata""".split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a reproducible sequence of random words, distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_df(spark, DOCUMENT_COLUMNS, records)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("the caller's own") for name in CONFLICTING_COLUMN_NAMES}
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def build_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(sets: Mapping, threshold_pct: int = 75) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return min_reachable_nodes(sets, edges)


def min_reachable_nodes(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
