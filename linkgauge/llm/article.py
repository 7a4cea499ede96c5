"""Identify the wrapper slots that contain the article and extract their text from a page."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

from linkgauge.llm.markup import GROUP, TEXT, Role, Term
from linkgauge.llm.wrappers import match, walk

# Elements that can contain an article.
CONTAINER_TAGS = frozenset({"article", "body", "div", "main", "section", "td"})

# Text is template text if it is identical on all pages that have its slot, and on at least this
# many. Repeated slots need twice as many pages, as their paragraphs match by chance more often.
MIN_TEMPLATE_PAGES = 3

# Score weights for template text and for text inside a nested container.
_TEMPLATE_WEIGHT = 0.05
_NESTED_CONTAINER_WEIGHT = 0.5

# Score multipliers for a container with a headline and paragraphs, and for an article-like name.
_HEADLINE_BONUS = 4
_ARTICLE_ROLE_BONUS = 3

_PARAGRAPH_TAGS = ("p", TEXT, GROUP)

Path = tuple[Term, ...]


def score_containers(wrapper: Term) -> dict[Term, float]:
    """Score each container by its weighted non-link text length per occurrence."""
    scores = {}

    def score_subtree(term: Term) -> float:
        if term.tag == TEXT:
            is_template = (
                term.fixed and term.occurrences == term.pages >= MIN_TEMPLATE_PAGES
            )
            return (term.chars - term.link_chars) * (
                _TEMPLATE_WEIGHT if is_template else 1
            )
        total = sum(map(score_subtree, term.body))
        if term.tag in CONTAINER_TAGS:
            scores[term] = total / term.occurrences
            total *= _NESTED_CONTAINER_WEIGHT
        return 0 if term.role == Role.FURNITURE else total

    score_subtree(wrapper)
    return scores


def extract_article_blocks(
    page: Term, wrapper: Term, scores: dict[Term, float]
) -> list[str]:
    """Return the article's text blocks in order, including the headline. Mutates ``page``."""
    return _AlignedPage(page, wrapper, scores).blocks()


class _AlignedPage:
    """A page whose terms are mapped to the matching terms of its wrapper."""

    def __init__(self, page: Term, wrapper: Term, scores: dict[Term, float]):
        self.page = page
        self.models = dict(match(wrapper, page))
        self.ratings = scores
        self.length = _text_length(page)

    def blocks(self) -> list[str]:
        self._strip_furniture(self.page)
        slots = [slot for term in self._article() for slot in _iter_text_slots(term)]
        template_slots = set(filter(self._is_template, slots))
        # If most text is constant, the host's pages are duplicates of one article, so keep it all.
        fixed_chars = sum(
            slot.chars * self._model(slot).pages for slot in template_slots
        )
        if 2 * fixed_chars > sum(model.chars for model in set(map(self._model, slots))):
            template_slots = set()
        return [slot.text for slot in slots if slot not in template_slots]

    def _model(self, term: Term) -> Term:
        return self.models.get(term, term)

    def _recurs(self, term: Term) -> bool:
        return self._model(term).occurrences > self._model(term).pages

    def _is_template(self, slot: Term) -> bool:
        model = self._model(slot)
        min_pages = MIN_TEMPLATE_PAGES * (2 if self._recurs(slot) else 1)
        return model.pages >= min_pages and slot.fixed[0] in model.fixed

    def _strip_furniture(self, term: Term, article_tag: str = "") -> None:
        """Remove links and boilerplate. ``article_tag`` is the tag of the enclosing article."""
        content_terms = []
        for child in term.body:
            if child.tag == TEXT:
                model = self._model(child)
                if term.tag == "h1" or 4 * model.link_chars <= 3 * model.chars:
                    content_terms.append(child)
            elif child.role == Role.HEADER and not article_tag:
                content_terms += filter(self._is_changing_headline, walk(child))
            elif not _is_excluded(child, article_tag) or self._holds_page(child):
                starts_article = article_tag != "article" and child.role == Role.ARTICLE
                self._strip_furniture(
                    child, child.tag if starts_article else article_tag
                )
                content_terms.append(child)
        term.body = content_terms

    def _is_changing_headline(self, term: Term) -> bool:
        return term.tag == "h1" and not any(
            self._model(slot).fixed for slot in _iter_text_slots(term)
        )

    def _holds_page(self, term: Term) -> bool:
        """Return whether an element that looks like boilerplate contains the whole article."""
        tags = {node.tag for node in walk(term)}
        return (
            "main" in tags
            or {"h1", "p"} <= tags
            and 2 * _text_length(term) > self.length
        )

    def _main_box(self) -> Path:
        """Return the path to the main content container, ranked using host-wide text scores."""
        paths = list(_iter_container_paths(self.page))
        all_matched = all(path[-1] in self.models for path in paths)
        scores = (
            self.ratings if all_matched else self.ratings | score_containers(self.page)
        )

        def rank_key(path: Path) -> tuple[bool, float]:
            container = path[-1]
            tags = {child.tag for child in container.body}
            score = scores[self._model(container)]
            if "h1" in tags and not tags.isdisjoint(_PARAGRAPH_TAGS):
                score *= _HEADLINE_BONUS
            if any(node.role == Role.ARTICLE for node in path):
                score *= _ARTICLE_ROLE_BONUS
            return (
                container.tag == "article" and not tags.isdisjoint(("h1", "header")),
                score,
            )

        return max(paths, key=rank_key)

    def _article(self) -> list[Term]:
        """Return the main content with its other sections and headline, minus reader comments."""
        *ancestors, container = path = self._main_box()
        while ancestors and (
            self._is_part(container) or any(node.tag == "article" for node in ancestors)
        ):
            container = ancestors.pop()
        terms = list(container.body)
        while terms and terms[-1] not in path and self._lists_replies(terms[-1]):
            terms.pop()
        return (
            terms
            if _has_headline(container)
            else self._lead_up_to(container, ancestors) + terms
        )

    def _is_part(self, container: Term) -> bool:
        return (
            container.tag != "article"
            and self._recurs(container)
            and not _has_headline(container)
        )

    def _lists_replies(self, term: Term) -> bool:
        """Detect comment lists: repeated records (e.g. name and text) that are not subsections."""
        return term.tag in CONTAINER_TAGS and any(
            node.tag in ("div", "li")
            and self._recurs(node)
            and len({child.key for child in node.body}) > 1
            and node.body[0].tag not in ("h2", "h3")
            for node in walk(term)
        )

    def _lead_up_to(self, container: Term, ancestors: list[Term]) -> list[Term]:
        """Return the preceding headline, plus intervening terms if in the same nested container."""
        if len(ancestors) > 1 and container in ancestors[-1].body:
            siblings = ancestors[-1].body[: ancestors[-1].body.index(container)]
            if headline_indices := [
                i for i, term in enumerate(siblings) if _has_headline(term)
            ]:
                if not any(
                    map(
                        self._is_template,
                        _iter_text_slots(siblings[headline_indices[-1]]),
                    )
                ):
                    return siblings[headline_indices[-1] :]
        preceding_terms = takewhile(lambda term: term is not container, walk(self.page))
        return [term for term in preceding_terms if term.tag == "h1"][-1:]


def _is_excluded(term: Term, article_tag: str) -> bool:
    """Return whether a term is boilerplate or a nested article, which is treated as a comment."""
    return term.role == Role.FURNITURE or term.tag == article_tag == "article"


def _iter_text_slots(term: Term) -> Iterator[Term]:
    return (node for node in walk(term) if node.tag == TEXT)


def _text_length(term: Term) -> int:
    """Count characters, excluding links so that a long menu cannot outweigh the article."""
    return sum(node.chars - node.link_chars for node in walk(term))


def _has_headline(term: Term) -> bool:
    return any(node.tag == "h1" for node in walk(term))


def _iter_container_paths(term: Term, path: Path = ()) -> Iterator[Path]:
    """Yield the path to each container, starting from its outermost enclosing container."""
    if term.tag in CONTAINER_TAGS:
        path = (*path, term)
        yield path
    for child in term.body:
        if child.tag != TEXT:
            yield from _iter_container_paths(child, path)
