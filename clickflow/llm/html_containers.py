"""Score the containers of an HTML page and extract the text under a given path."""

from collections.abc import Sequence
from itertools import compress

from clickflow.llm.html_page import CONTAINER_TAGS, HEADING_TAGS, Page, Role

# Fraction of a container's score that propagates to its parent. An article with several sections
# therefore outscores each section, while a plain wrapper scores lower than its child.
INHERITED_SCORE_RATIO = 0.7

LANDMARK_TAGS = {"h1", "main", "article"}

# Link count and link density thresholds for classifying a list or container as a menu.
MENU_LINKS = 3
MENU_LINK_RATIO = 0.8
MENU_TAGS = (CONTAINER_TAGS - LANDMARK_TAGS) | {"ul", "ol"}

# An element that contains a title but less non-link text than this is a banner, not a wrapper.
WRAPPER_CHARS = 100

# Containers with no class or id can share a path by coincidence, so low-scoring ones are dropped.
ANONYMOUS_PATH_STEPS = ("div", "td")
ANONYMOUS_SCORE_RATIO = 0.25


class ScoredPage:
    """A parsed page whose elements are scored by how much non-link text they contain."""

    def __init__(self, html: str):
        page = Page(html)
        self._elements = page.elements
        self._blocks = page.blocks
        self._wanted = self._wanted_elements(self._corrected_roles())
        self._scores = [
            (
                max(element.chars - element.link_chars, element.chars / 10)
                if is_content
                else 0.0
            )
            for element, is_content in zip(self._elements, self._wanted)
        ]
        # Any parent of a title can be the article, including a list item or a custom element.
        self._titled = {
            element.parent
            for element in compress(self._elements, self._wanted)
            if element.tag.name == "h1"
        }
        self._containers: dict[str, list[int]] = {"body": [0]}
        for index in range(len(self._elements) - 1, 0, -1):
            element, score = self._elements[index], self._scores[index]
            is_container = element.tag.name in CONTAINER_TAGS
            if is_container or index in self._titled:
                self._containers.setdefault(element.path, []).append(index)
            self._scores[element.parent] += (
                score * INHERITED_SCORE_RATIO if is_container else score
            )

    def all_paths(self) -> list[str]:
        """Return the paths of all containers, including empty ones."""
        return list(self._containers)

    def paths(self) -> list[str]:
        """Return the paths of containers that have non-boilerplate text."""
        return [path for path in self._containers if self._path_score(path)]

    def best_path(self) -> str | None:
        """Return the path of the top-scoring container, or of its enclosing article if it has one."""
        candidates = sorted(
            index for indices in self._containers.values() for index in indices
        )
        best = max(candidates, key=self._scores.__getitem__)
        if not self._scores[best]:
            return None
        ancestors = [best]
        while ancestors[-1]:
            ancestors.append(self._elements[ancestors[-1]].parent)
        if not self._titled.isdisjoint(ancestors[:-1][:2]):
            best = next(index for index in ancestors if index in self._titled)
        articles = (
            index for index in ancestors if self._elements[index].tag.name == "article"
        )
        return self._elements[next(articles, best)].path

    def choose_path(self, consensus_paths: Sequence[str]) -> str | None:
        """Return the first consensus path with text on this page, falling back to `best_path`.

        If the host's article container is present but empty, the page has no main text.
        """
        matching_paths = [path for path in consensus_paths if path in self._containers]
        non_empty_paths = [path for path in matching_paths if self._path_score(path)]
        named_paths = [path for path in matching_paths if not _is_anonymous(path)]
        return next(iter(non_empty_paths + named_paths), None) or self.best_path()

    def text(self, path: str | None) -> str:
        """Return the content blocks under ``path`` in document order, separated by blank lines."""
        if path is None:
            return ""
        min_score = (
            self._path_score(path) * ANONYMOUS_SCORE_RATIO if _is_anonymous(path) else 0
        )
        selected = {
            index
            for index in self._containers[path]
            if self._scores[index] >= min_score
        }
        for index, element in enumerate(self._elements):
            if element.parent in selected:
                selected.add(index)
        return "\n\n".join(
            text
            for index, text in self._blocks
            if index in selected and self._wanted[index]
        )

    def _path_score(self, path: str) -> float:
        return max(self._scores[index] for index in self._containers[path])

    def _wanted_elements(self, roles: list[Role]) -> list[bool]:
        """Return a mask of the elements outside boilerplate, keeping headings in article headers."""
        roles, in_article, content_mask = list(roles), [False] * len(roles), []
        for index, element in enumerate(self._elements):
            role = roles[index] = max(roles[index], roles[element.parent])
            in_article[index] = (
                in_article[element.parent] or element.tag.name == "article"
            )
            is_title = (
                role is Role.HEADER
                and in_article[index]
                and element.tag.name in HEADING_TAGS
            )
            content_mask.append(role is Role.CONTENT or is_title)
        return content_mask

    def _corrected_roles(self) -> list[Role]:
        """Return the roles inferred from the markup, adjusted for each element's content.

        Regardless of class or id, a list of links is a menu, and an element enclosing the title or
        main content is a layout wrapper if it has more text than the page would have without it.
        """
        elements = self._elements
        roles = [element.tag.role for element in elements]
        non_link_chars = [element.chars - element.link_chars for element in elements]
        link_chars = [element.link_chars for element in elements]
        link_counts = [element.links for element in elements]
        landmarks = [LANDMARK_TAGS & {element.tag.name} for element in elements]
        content_chars = sum(compress(non_link_chars, self._wanted_elements(roles)))
        for index in range(len(elements) - 1, 0, -1):
            name = elements[index].tag.name
            parent = elements[index].parent
            role = roles[index]
            if role in (Role.FURNITURE, Role.COMMENTS):
                subtree_landmarks = landmarks[index]
                wraps_title = (
                    "h1" in subtree_landmarks and non_link_chars[index] >= WRAPPER_CHARS
                )
                wraps_sole_article = (
                    "article" in subtree_landmarks
                    and role is Role.FURNITURE
                    and not content_chars
                )
                if (
                    wraps_title or wraps_sole_article or "main" in subtree_landmarks
                ) and non_link_chars[index] > content_chars:
                    roles[index] = Role.CONTENT
            elif name in MENU_TAGS and link_counts[index] >= MENU_LINKS:
                if link_chars[index] > MENU_LINK_RATIO * (
                    link_chars[index] + non_link_chars[index]
                ):
                    roles[index] = max(role, Role.FURNITURE)
            if roles[index] <= Role.HEADER:
                non_link_chars[parent] += non_link_chars[index]
                link_chars[parent] += link_chars[index]
                link_counts[parent] += link_counts[index]
                landmarks[parent] |= landmarks[index]
        return roles


def _is_anonymous(path: str) -> bool:
    return path.rpartition(">")[2] in ANONYMOUS_PATH_STEPS
