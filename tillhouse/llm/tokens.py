"""Token counting with batch encoding in Arrow UDFs.

The Python workers return only lengths. Texts are split at boundaries that no token can span, so the
per-part counts sum to the count of the full text. Parts are encoded in batches balanced by byte size.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    balanced_ranges,
    binary_slices,
    sizes_to_offsets,
    map_texts,
    raw_bytes,
    segment_sums,
)
from tillhouse.llm.tables import select_texts
from tillhouse.llm.words import Words

ID_TYPE = np.dtype("<u4")
PART_CHARS = 16_384
# The tokenizer libraries use on the order of 100 bytes per token while encoding, so feed them smaller batches.
ENCODER_BATCH_BYTES = 256 << 10
# Limits on entry count and word size for the per-worker token id cache (about 40 MB).
MAX_CACHED_WORDS = 1_200_000
MAX_CACHED_WORD_BYTES = 32

# Tokenizer overhead per part, expressed in bytes of text.
_BYTES_PER_PART = 16
_MAX_CHUNKS = 500
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;?'
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Trailing punctuation followed by an ASCII letter or digit, kana or Chinese character, none of which combine with it.
_PUNCTUATION_BEFORE_LETTER = (
    f"([{re.escape(_TRAILING_PUNCTUATION)}、。！，？])([0-9A-Za-zぁ-ゖァ-ヺ一-龥])"
)
_SPACE_BETWEEN_LETTERS = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, part_chars: int = PART_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, without BOS/EOS tokens or truncation.

    ``tokenizer_file`` is a tokenizers ``.json`` file or a SentencePiece ``.model`` file, and must be readable
    by every executor. Special tokens in the text get the library's default handling.

    Null or empty text has 0 bytes and 0 tokens. Rows are processed independently: null and duplicate ids
    pass through unchanged, other columns are ignored, and empty input produces empty output.
    """

    def count_batch(batch: pa.RecordBatch) -> dict:
        lengths = load_encoder(tokenizer_file, part_chars).lengths(batch["text"])
        return {"n_bytes": pc.binary_length(batch["text"]), "n_tokens": lengths}

    return map_texts(
        select_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching tokenizer wrapper, paired with a text splitter that does not change the resulting tokens."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[list[int]]],
        splitter: Callable[[pa.Array], Words],
    ):
        self._encode, self._cut = encode, splitter
        self._known = pa.schema({"part": pa.string(), "ids": pa.binary()}).empty_table()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        parts = self._cut(texts)
        lengths = (
            pc.binary_length(self._encode_distinct(parts.vocabulary)).to_numpy()
            // ID_TYPE.itemsize
        )
        return segment_sums(lengths[parts.codes], parts.bounds)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        parts = self._cut(texts)
        data, offsets = raw_bytes(
            self._encode_distinct(parts.vocabulary).take(parts.codes)
        )
        return data.view(ID_TYPE), offsets[parts.bounds] // ID_TYPE.itemsize

    def _encode_distinct(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of each part as bytes, calling the tokenizer only for cache misses."""
        parts = parts.cast(pa.string())
        matches = pc.index_in(self._known["part"], parts)
        hits = matches.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(parts)), hits, assume_unique=True)
        new_parts = parts.take(misses)
        sizes = pc.binary_length(new_parts).to_numpy()
        new_ids = [pa.array([], pa.binary())]
        for start, stop in balanced_ranges(
            sizes + _BYTES_PER_PART, ENCODER_BATCH_BYTES
        ):
            ids = self._encode(
                new_parts[start:stop].to_numpy(zero_copy_only=False).tolist()
            )
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            new_ids.append(
                binary_slices(flat_ids, sizes_to_offsets(list(map(len, ids)))).cast(
                    pa.binary()
                )
            )
        encoded = pa.concat_arrays(
            [*self._known["ids"].filter(matches.is_valid()).chunks, *new_ids]
        )
        self._remember(
            pa.table({"part": new_parts, "ids": encoded[len(hits) :]}).filter(
                sizes <= MAX_CACHED_WORD_BYTES
            )
        )
        return encoded.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, entries: pa.Table) -> None:
        # Frequent words tend to be seen first, so evict the newest entries when the cache is full.
        num_retained = (
            MAX_CACHED_WORDS * 3 // 4 if len(self._known) > MAX_CACHED_WORDS else None
        )
        self._known = pa.concat_tables([self._known[:num_retained], entries])
        if self._known["part"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str, part_chars: int = PART_CHARS) -> Encoder:
    """Load the encoder for a tokenizer file, cached per worker.

    If the tokenizer drops whitespace, texts are split into words so that each distinct word is encoded once.
    For byte-level and SentencePiece models, they are split about every ``part_chars`` characters, at a space
    between letters. Texts are left unsplit if no split is known to be safe for the tokenizer.
    """
    if tokenizer_file.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_file)
        # The model prepends a space to each part, which replaces the one removed by the split.
        splitter = _make_splitter(
            part_chars if _pieces_start_at_spaces(model) else None, keep_space=False
        )
        return Encoder(lambda parts: model.encode(parts, num_threads=1), splitter)

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(parts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        ]

    config = json.loads(tokenizer.to_str())
    if _drops_whitespace(config):
        pretokenize = partial(_pretokenize_words, part_chars=part_chars)
        return Encoder(
            encode,
            pretokenize if _lowercases_and_splits_punctuation(config) else Words.of,
        )
    return Encoder(
        encode,
        _make_splitter(
            part_chars if _is_plain_byte_level(config) else None, keep_space=True
        ),
    )


def split_long_text(
    text: str, part_chars: int | None, keep_space: bool
) -> Iterator[str]:
    """Split at a space between letters once a part reaches ``part_chars``. Text with no such space is not split."""
    start = 0
    while part_chars and (
        space := _SPACE_BETWEEN_LETTERS.search(text, start + part_chars)
    ):
        yield text[start : space.start()]
        start = space.start() if keep_space else space.end()
    yield text[start:]


def _pretokenize_words(texts: pa.Array, part_chars: int) -> Words:
    """Split texts into words, normalizing "Word," to "word" and "," so there are far fewer distinct words to encode.

    Long runs without whitespace, such as Chinese prose or encoded data, are also split after punctuation.
    """
    words = Words.of(texts)
    vocabulary = words.vocabulary.cast(pa.string())
    is_long = pc.greater(pc.binary_length(vocabulary), part_chars)
    spaced = pc.replace_substring_regex(
        vocabulary.filter(is_long), _PUNCTUATION_BEFORE_LETTER, r"\1 \2"
    )
    vocabulary = (
        pc.replace_with_mask(vocabulary, is_long, spaced) if len(spaced) else vocabulary
    )
    letters = pc.ascii_rtrim(vocabulary, _TRAILING_PUNCTUATION)
    punctuation = pc.ascii_ltrim(vocabulary, ascii_letters)
    normalized = pc.binary_join_element_wise(pc.ascii_lower(letters), punctuation, " ")
    return words.respelled(
        pc.if_else(pc.ascii_is_alpha(letters), normalized, vocabulary)
    )


def _make_splitter(
    part_chars: int | None, keep_space: bool
) -> Callable[[pa.Array], Words]:
    def split_texts(texts: pa.Array) -> Words:
        parts = [
            list(split_long_text(text, part_chars, keep_space))
            for text in texts.to_pylist()
        ]
        encoded = pa.array(
            [part for text_parts in parts for part in text_parts], pa.large_string()
        ).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(list(map(len, parts))),
        )

    return split_texts


def _pieces_start_at_spaces(model: SentencePieceProcessor) -> bool:
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    adds_space = model.encode("a b") == model.encode("a") + model.encode("b")
    return adds_space and not any(
        _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE) for piece in pieces
    )


# Normalizers whose effects never cross a whitespace boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizers that split on all whitespace and discard it.
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def _drops_whitespace(config: dict) -> bool:
    first, *rest = _get_steps(config["pre_tokenizer"], "pretokenizers") or [None]
    return (
        first in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_steps(config["normalizer"], "normalizers")
        )
        and _added_tokens_are_local(config)
    )


def _lowercases_and_splits_punctuation(config: dict) -> bool:
    is_word_like = {*ascii_letters, *_TRAILING_PUNCTUATION}.issuperset
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        {"type": "Lowercase"} in _get_steps(config["normalizer"], "normalizers")
        and _get_steps(config["pre_tokenizer"], "pretokenizers")[0]
        != {"type": "WhitespaceSplit"}
        and not any(
            is_word_like(token) or re.search(_PUNCTUATION_BEFORE_LETTER, token)
            for token in added_tokens
        )
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not config["normalizer"]
    )
    return is_plain and _added_tokens_are_local(config)


def _added_tokens_are_local(config: dict) -> bool:
    return not any(
        re.search(r"\s", token["content"]) or token["rstrip"]
        for token in config["added_tokens"]
    )


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
