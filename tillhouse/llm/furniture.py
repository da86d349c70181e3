"""Detect hidden and boilerplate HTML elements from their own tags and attributes."""

import re
from functools import lru_cache

from tillhouse.llm.dom import BLOCK_TAGS, HEADING_TAGS, Node

# Tags whose content is not page text, followed by the tags, roles and names that indicate boilerplate.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
INLINE_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo skip sponsor sponsored".split()
)
BLOCK_BOILERPLATE_NAMES = INLINE_BOILERPLATE_NAMES | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion foot
    footer gdpr header masthead menu modal nav navigation newsletter notice pagination paywall popup recommended
    related replies reply respond share sharing sidebar signup social subscribe toolbar topbar widget""".split()
)
BOILERPLATE_HEADINGS = re.compile(
    r"[\W\d]*((readers?'?|user) )?(comments?|replies|responses|leave a (comment|reply)|related (articles|posts)"
    r"|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Suffixes appended to a name without a separator, as in "cookiebar".
_CONTAINER_SUFFIX = re.compile(
    r"(area|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)$"
)
# Modifier classes describe an element's state or topic, not its role: "has-sidebar", "tag-social", "comments-open".
_MODIFIER = re.compile(
    r"(category|has|no|tag|topic|with|without)[-_].*|.*[-_](allowed|enabled)|comments-(open|closed)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def is_unshown(node: Node) -> bool:
    """Return whether the element is hidden or its content is not rendered as page text."""
    attributes = node.attributes
    is_hidden = "hidden" in attributes or (
        node.tag in BLOCK_TAGS and attributes.get("aria-hidden") == "true"
    )
    return (
        node.tag in NON_TEXT_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def get_name_tokens(node: Node) -> frozenset[str]:
    """Return lowercase tokens from the naming attributes. Headings use only ``class``, as their id repeats their text."""
    attribute_names = (
        ("class",)
        if node.tag in HEADING_TAGS
        else ("class", "id", "itemprop", "aria-label")
    )
    return _tokenize_labels(
        " ".join(filter(None, map(node.attributes.get, attribute_names)))
    )


def find_boilerplate_signals(node: Node) -> set[str]:
    """Return the element's tag, role and name tokens that indicate boilerplate such as menus, ads or comments."""
    signals = {node.tag} & BOILERPLATE_TAGS
    if node.attributes:
        signals |= {node.attributes.get("role")} & BOILERPLATE_ROLES
        signals |= get_name_tokens(node) & (
            BLOCK_BOILERPLATE_NAMES
            if node.tag in BLOCK_TAGS
            else INLINE_BOILERPLATE_NAMES
        )
    return signals


@lru_cache(maxsize=1024)
def _tokenize_labels(labels: str) -> frozenset[str]:
    filtered_labels = " ".join(
        label for label in labels.split() if not _MODIFIER.fullmatch(label)
    )
    tokens = [token.lower() for token in _NAME_PART.findall(filtered_labels)]
    return frozenset([*tokens, *(_CONTAINER_SUFFIX.sub("", token) for token in tokens)])
