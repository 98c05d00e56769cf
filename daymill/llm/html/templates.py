"""Infer a host's page template from token equivalence classes and use it to extract main text.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token is an
element or text block identified by its role, which is its path from the root. Tokens with equal counts on
every page of a host were generated by the same part of its template. Anything not covered by such an
equivalence class is a data slot.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Set
from typing import NamedTuple

from daymill.llm.html.outline import CONTAINER_TAGS, ROOT_ROLE, TextBlock, Outline

# A subtree counts as the main content if it holds more than this share of the enclosing prose.
_DOMINANT_SHARE = 0.6
# Prose weight is multiplied by this in a non-repeated article or main element, and divided by it in repeated records.
_EMPHASIS = 10
# If slots hold less than this share of the prose, the pages are duplicates and their shared text is not template text.
_MIN_SLOT_SHARE = 0.1
# A list or container with less than this share of its text outside links is a menu.
_MENU_SHARE = 0.3
_LISTING_TAGS = frozenset(("div", "ol", "section", "table", "ul"))
# Text at least this long between the title and the article is a lead paragraph, not a byline.
_MAX_BYLINE_CHARS = 80
# Shorter text is a byline if it credits an author or contains a year, and is not a sentence.
_BYLINE_PATTERN = re.compile(
    r"(?i)^(?:by|von|par|por|posted|published|updated|written)\b|\b(?:19|20)[0-9]{2}\b"
)


class Token(NamedTuple):
    """Token statistics aggregated over pages. ``tag`` is null for text; equal ``vector`` means equal per-page counts."""

    role: int
    parent: int | None
    tag: str | None
    is_furniture: bool
    pages: int
    occurrences: int
    prose: int
    vector: int


class Template(NamedTuple):
    """The roles of a template's static text, repeated records and article slots."""

    fixed: frozenset[int] = frozenset()
    records: frozenset[int] = frozenset()
    articles: frozenset[int] = frozenset()


def extract_page_tokens(page: Outline, page_weight: int = 1) -> list[Token]:
    """Return the tokens of one page.

    Summing ``vector`` over pages, each with a random ``page_weight``, gives a hash of the occurrence vector.
    """
    counts = Counter(node.role for nodes in page for node in nodes)
    prose = dict.fromkeys(counts, 0)
    for block in page.blocks:
        prose[block.role] += block.prose
        prose[block.parent] += block.prose
    nodes_by_role = {element.role: element for element in page.elements}
    nodes_by_role |= {
        block.role: (block.role, block.parent, None, False) for block in page.blocks
    }
    return [
        Token(*node, 1, counts[role], prose[role], counts[role] * page_weight)
        for role, node in nodes_by_role.items()
    ]


def infer_template(frequent_tokens: Iterable[Token]) -> Template:
    """Infer a host's template from the tokens that appear on many of its pages."""
    tokens = _find_reachable_tokens({token.role: token for token in frequent_tokens})
    classes = _find_equivalence_classes(tokens)
    fixed_tokens = [
        token for members in classes for token in members if token.tag is None
    ]
    content_roles = _find_content_roles(tokens)
    total_prose = sum(tokens[role].prose for role in content_roles if tokens[role].tag)
    if (
        sum(token.prose for token in fixed_tokens if token.role in content_roles)
        > (1 - _MIN_SLOT_SHARE) * total_prose
    ):
        fixed_tokens = []
    for token in fixed_tokens:
        tokens[token.parent] = tokens[token.parent]._replace(
            prose=tokens[token.parent].prose - token.prose
        )
    record_roles = frozenset(
        members[0].role
        for members in classes
        if members[0].occurrences > members[0].pages
    )
    return Template(
        frozenset(token.role for token in fixed_tokens),
        record_roles,
        _find_article_slots(tokens, record_roles),
    )


def extract_article_text(page: Outline, template: Template) -> str:
    """Extract the article slot's text and adjacent text under its title, excluding template text and boilerplate.

    If the page fills none of its host's article slots, or has no host template, slots are inferred from the page alone.
    """
    page = page._replace(
        blocks=[block for block in page.blocks if block.role not in template.fixed]
    )
    tokens = {token.role: token for token in extract_page_tokens(page)}
    blocks = _extract_article_blocks(page, tokens, template.articles, template.records)
    blocks = blocks or _extract_article_blocks(
        page, tokens, _find_article_slots(tokens, template.records), template.records
    )
    return "\n\n".join(blocks)


def _find_reachable_tokens(tokens: dict[int, Token]) -> dict[int, Token]:
    """Return the tokens reachable from the root in breadth-first order, so parents precede their children."""
    children = _group_by_parent(tokens)
    ordered = [tokens[ROOT_ROLE]] if ROOT_ROLE in tokens else []
    for token in ordered:
        ordered.extend(sorted(children[token.role], key=lambda child: child.role))
    return {token.role: token for token in ordered}


def _group_by_parent(tokens: dict[int, Token]) -> dict[int, list[Token]]:
    children = defaultdict(list)
    for token in tokens.values():
        children[token.parent].append(token)
    return children


def _find_equivalence_classes(tokens: dict[int, Token]) -> list[list[Token]]:
    """Return the valid equivalence classes, each with its outermost token first.

    Tokens in different subtrees can share a vector by chance, so each class is first split by the nearest
    ancestor in another class. The root's class encloses everything and is never split. A class is valid if
    it has multiple tokens, including a container. This keeps text that merely co-occurs, as in duplicates
    of one article, out of the template. Article titles are also excluded.
    """
    classes, enclosing_roles = defaultdict(list), {}
    for token in tokens.values():
        inherits_scope = (
            token.parent is None or tokens[token.parent].vector == token.vector
        )
        enclosing_roles[token.role] = (
            enclosing_roles.get(token.parent) if inherits_scope else token.parent
        )
        scope = (
            None
            if token.vector == tokens[ROOT_ROLE].vector
            else enclosing_roles[token.role]
        )
        is_title = (
            token.tag is None
            and tokens[token.parent].tag == "h1"
            and _is_inside_tag("article", token, tokens)
        )
        if not is_title:
            classes[token.vector, scope].append(token)
    structural_tags = CONTAINER_TAGS | {"body", "li"}
    return [
        members
        for members in classes.values()
        if len(members) > 1 and any(t.tag in structural_tags for t in members)
    ]


def _is_inside_tag(tag: str, token: Token, tokens: dict[int, Token]) -> bool:
    while token.parent is not None and token.tag != tag:
        token = tokens[token.parent]
    return token.tag == tag


def _sum_subtrees(
    tokens: dict[int, Token], role_values: Iterable[tuple[int, float]]
) -> Counter:
    """Sum the ``(role, value)`` pairs over each role's subtree, including the role itself."""
    sums = Counter()
    for role, value in role_values:
        sums[role] += value
    for token in reversed(tokens.values()):
        if token.role in sums:
            sums[token.parent] += sums[token.role]
    return sums


def _find_content_roles(tokens: dict[int, Token]) -> set[int]:
    """Return the roles outside boilerplate elements.

    An element flagged as boilerplate is treated as a plain wrapper if it contains the main element, or a
    title and most of the page's prose.
    """
    elements = [token for token in tokens.values() if token.tag]
    main_counts, title_counts = (
        _sum_subtrees(tokens, [(e.role, 1) for e in elements if e.tag == tag])
        for tag in ("main", "h1")
    )
    prose = _sum_subtrees(
        tokens, [(e.role, e.prose) for e in elements if e.tag != "h1"]
    )
    content_roles = set()
    for role, token in tokens.items():
        if token.parent is None or token.parent in content_roles:
            if (
                not token.is_furniture
                or main_counts[role]
                or title_counts[role]
                and prose[role] > _DOMINANT_SHARE * prose[ROOT_ROLE]
            ):
                content_roles.add(role)
    return content_roles


def _find_article_slots(
    tokens: dict[int, Token], record_roles: frozenset[int]
) -> frozenset[int]:
    """Find article slots by descending from the root through non-repeated containers that hold most of the slot prose.

    Traversal stops at an article element, or where the next container has sibling paragraphs.
    Prose is averaged over the pages that have a container, so each of a host's layouts gets its own slot.
    """
    content_roles = _find_content_roles(tokens)
    elements = {
        role: token
        for role, token in tokens.items()
        if token.tag and role in content_roles
    }
    children, weights = _group_by_parent(elements), {}

    def is_landmark(token: Token) -> bool:
        return token.tag in ("article", "main") and token.occurrences == token.pages

    for token in reversed(elements.values()):
        multiplier = (
            _EMPHASIS
            if is_landmark(token)
            else 1 / _EMPHASIS if token.role in record_roles else 1
        )
        weights[token.role] = multiplier * (
            token.prose + sum(weights[child.role] for child in children[token.role])
        )

    slots, queue = set(), list(children[None])
    for token in queue:
        min_weight = _DOMINANT_SHARE * weights[token.role] / token.pages
        containers = (
            child for child in children[token.role] if child.tag in CONTAINER_TAGS
        )
        non_repeated = (
            child for child in containers if child.occurrences == child.pages
        )
        dominant_children = [
            child
            for child in non_repeated
            if weights[child.role] / child.pages > min_weight
        ]
        if token.tag == "article":
            dominant_children = []
        elif token.prose or any(
            child.tag == "p" and weights[child.role] for child in children[token.role]
        ):
            dominant_children = list(filter(is_landmark, dominant_children))
        queue.extend(dominant_children)
        if not dominant_children:
            slots.add(token.role)
    return frozenset(slots)


def _extract_article_blocks(
    page: Outline,
    tokens: dict[int, Token],
    slots: frozenset[int],
    record_roles: frozenset[int],
) -> list[str]:
    """Return the text blocks in ``slots``, plus the rest of the article if the slots do not contain the title.

    Link-heavy subtrees are dropped as menus unless all of the page's slots are article elements.
    """
    content_roles = _find_content_roles(tokens)
    slots_are_articles = all(
        tokens[role].tag == "article" for role in slots & tokens.keys()
    )
    article_roles = _find_subtree_roles(
        slots & content_roles,
        (
            content_roles
            if slots_are_articles
            else content_roles - _find_menu_roles(page, tokens)
        ),
        tokens,
    )
    indices = [i for i, block in enumerate(page.blocks) if block.role in article_roles]
    if indices and not any(tokens[role].tag == "h1" for role in article_roles):
        indices = sorted(
            {
                *indices,
                *_find_extra_article_blocks(
                    page, tokens, content_roles, record_roles, indices[0]
                ),
            }
        )
    return [page.blocks[i].text for i in indices]


def _find_extra_article_blocks(
    page: Outline,
    tokens: dict[int, Token],
    content_roles: set[int],
    record_roles: frozenset[int],
    slot_start: int,
) -> list[int]:
    """Return the indices of the last title before block ``slot_start`` and of the blocks in their common container.

    Boilerplate, menus, repeated records and bylines are excluded. An article or main element nested in that
    container is assumed complete except for its title and lead. A slot with no heading expands to its
    outermost container.
    """
    blocks = page.blocks
    ancestors = _get_ancestor_roles(page.blocks[slot_start], tokens)
    preceding_indices = (
        i
        for i in range(slot_start)
        if blocks[i].role in content_roles and blocks[i].prose
    )
    title_indices = [
        i for i in preceding_indices if tokens[blocks[i].parent].tag == "h1"
    ][-1:]
    landmarks = [role for role in ancestors if tokens[role].tag in ("article", "main")]
    if title_indices:
        title_ancestors = set(_get_ancestor_roles(blocks[title_indices[0]], tokens))
        container, lead_range = next(
            role for role in ancestors if role in title_ancestors
        ), range(title_indices[0] + 1, slot_start)
        search_range = (
            range(len(blocks))
            if title_ancestors.issuperset(landmarks)
            else () if container == ROOT_ROLE else lead_range
        )
    elif len(ancestors) > 1 and tokens[ancestors[0]].tag not in ("h2", "h3"):
        container, lead_range, search_range = (
            (landmarks or ancestors[-2:])[0],
            (),
            range(len(blocks)),
        )
    else:
        return []
    candidate_roles = _find_subtree_roles(
        {container},
        content_roles
        - _find_menu_roles(page, tokens)
        - record_roles
        - _find_repeated_records(tokens),
        tokens,
    )
    candidate_indices = (i for i in search_range if blocks[i].role in candidate_roles)
    return title_indices + [
        i for i in candidate_indices if not (i in lead_range and _is_byline(blocks[i]))
    ]


def _find_subtree_roles(
    roots: Set[int], allowed_roles: Set[int], tokens: dict[int, Token]
) -> set[int]:
    """Return ``roots`` and all descendants reachable through ``allowed_roles``."""
    reachable = set(roots)
    for role, token in tokens.items():
        if token.parent in reachable and role in allowed_roles:
            reachable.add(role)
    return reachable


def _get_ancestor_roles(block: TextBlock, tokens: dict[int, Token]) -> list[int]:
    """Return the roles of a text block's ancestors, from its parent to the root."""
    path = [block.parent]
    while path[-1] != ROOT_ROLE:
        path.append(tokens[path[-1]].parent)
    return path


def _find_menu_roles(page: Outline, tokens: dict[int, Token]) -> set[int]:
    prose_margins = (
        (block.parent, block.prose - _MENU_SHARE * len(block.text))
        for block in page.blocks
    )
    subtree_margins = _sum_subtrees(tokens, prose_margins)
    return {
        role
        for role, token in tokens.items()
        if token.tag in _LISTING_TAGS and subtree_margins[role] < 0
    }


def _find_repeated_records(tokens: dict[int, Token]) -> set[int]:
    """Return the record roles on a single page: repeated elements that each have the same two or more child containers."""
    repeated = (
        token
        for token in tokens.values()
        if token.tag in CONTAINER_TAGS and token.occurrences > 1
    )
    field_counts = Counter(
        token.parent
        for token in repeated
        if token.occurrences == tokens[token.parent].occurrences
    )
    return {
        role
        for role, count in field_counts.items()
        if count > 1 and tokens[role].tag != "tr"
    }


def _is_byline(block: TextBlock) -> bool:
    return (
        block.prose < _MAX_BYLINE_CHARS
        and not block.text.endswith((".", "!", "?"))
        and bool(_BYLINE_PATTERN.search(block.text))
    )
