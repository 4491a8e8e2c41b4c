"""Rule-based extraction of records from HTML.

Spark's `xpath` functions reject ordinary HTML, and regular expressions cannot handle its nesting.
Parsing therefore runs outside the JVM in an Arrow UDF, which returns nested arrays for Spark to process.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from claimloom.functions import ColumnOrName
from claimloom.functions.strings import WHITE_SPACE

# Captures each tag's name and attributes. Comments, scripts, styles and declarations are skipped entirely.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|script[\s>].*?(?:</script\s*>|\Z)|style[\s>].*?(?:</style\s*>|\Z)|[!?][^>]*>?"""
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
SPACES = re.compile(f"[{WHITE_SPACE}]+")

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
BLOCK_TAGS = (
    "p",
    "div",
    "ul",
    "ol",
    "table",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "article",
    "section",
    "footer",
)
# End tags may be omitted. Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, ({"p"}, {*BLOCK_TAGS})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(
        ("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})
    ),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    "tr": ({"tr"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "a": ({"a"}, {"table"}),
    "option": ({"option"}, {"select"}),
}


@dataclass(frozen=True)
class SelectorStep:
    """Selector for elements with this tag whose attributes equal or contain the given strings.

    Searches the descendants of the previous step's matches, or their following siblings if `sibling` is set.
    """

    tag: str
    equals: Mapping[str, str] = field(default_factory=dict)
    contains: Mapping[str, str] = field(default_factory=dict)
    sibling: bool = False


@dataclass(frozen=True)
class Rule:
    """Extraction rule for the elements matched by `select`, in document order.

    If `fields` is set, the result is a list with one record per element. Each field's rule is evaluated
    relative to that element, and sibling searches stop at the next record. Otherwise, the result is the
    first match's `attribute` (or its text if `attribute` is unset), or null if nothing matches.
    """

    select: Sequence[SelectorStep] = ()
    fields: Mapping[str, "Rule"] = field(default_factory=dict)
    attribute: str | None = None

    @classmethod
    def from_config(cls, config: Mapping) -> "Rule":
        """Build a rule from a JSON config whose keys match the dataclass fields."""
        steps = [SelectorStep(**step) for step in config.get("select", [])]
        fields = {
            name: cls.from_config(rule)
            for name, rule in config.get("fields", {}).items()
        }
        return cls(**{**config, "select": steps, "fields": fields})

    def data_type(self) -> DataType:
        """Return the Spark data type of the rule's output."""
        record_schema = StructType(
            [StructField(name, rule.data_type()) for name, rule in self.fields.items()]
        )
        return ArrayType(record_schema) if self.fields else StringType()


def scrape(html: ColumnOrName, rule: Rule) -> Column:
    """Apply an extraction rule to each page.

    Extracted text has entities decoded and whitespace collapsed. Null input is treated as an empty page.
    """
    arrow_type = to_arrow_type(rule.data_type())

    @arrow_udf(rule.data_type())
    def scrape_pages(pages: pa.Array) -> pa.Array:
        parsed_pages = (_ParsedPage(page.as_py() or "") for page in pages)
        return pa.array(
            [
                page.extract(rule, page.elements[0], len(page.elements))
                for page in parsed_pages
            ],
            arrow_type,
        )

    return scrape_pages(html)


class _Element:
    """An HTML element. Its descendants span [`index` + 1, `end`) and its text nodes span [`first_text`, `end_text`)."""

    __slots__ = (
        "attributes",
        "end",
        "end_text",
        "first_text",
        "index",
        "parent",
        "tag",
    )

    def __init__(
        self,
        tag: str,
        attributes: str,
        index: int,
        first_text: int,
        parent: "_Element | None",
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.index, self.end = index, index + 1
        self.first_text = self.end_text = first_text

    def get(self, name: str) -> str | None:
        for attr_name, double_quoted, single_quoted, unquoted in ATTRIBUTE.findall(
            self.attributes
        ):
            if attr_name.lower() == name:
                return unescape(double_quoted or single_quoted or unquoted)
        return None

    def passes(self, step: SelectorStep) -> bool:
        for name, expected in step.equals.items():
            if self.get(name) != expected:
                return False
        for name, substring in step.contains.items():
            if substring not in (self.get(name) or ""):
                return False
        return True


class _ParsedPage:
    """A parsed HTML page: its elements in document order under a synthetic root, and its text nodes."""

    def __init__(self, html: str):
        tokens = MARKUP.split(html)
        self.texts = tokens[::3]
        self.elements = [_Element("", "", 0, 0, None)]
        self._open = self.elements[:]
        self._depths = defaultdict(list, {"": [0]})
        for text_index, (tag, attributes) in enumerate(
            zip(tokens[1::3], tokens[2::3], strict=True), start=1
        ):
            if not tag:
                continue
            tag = tag.lower()
            if tag[0] == "/":
                self._close((tag[1:],), ("table",), text_index)
                continue
            if tag in IMPLIED_END_TAGS:
                self._close(*IMPLIED_END_TAGS[tag], text_index)
            self.elements.append(
                _Element(
                    tag, attributes, len(self.elements), text_index, self._open[-1]
                )
            )
            if tag not in VOID_TAGS:
                self._depths[tag].append(len(self._open))
                self._open.append(self.elements[-1])
        self._close(("",), (), len(self.texts))

    def _close(
        self, tags: Iterable[str], boundary_tags: Iterable[str], text_index: int
    ) -> None:
        """Close the innermost open element matching `tags`, if it is in scope, along with its open descendants."""
        depth = self._innermost(tags)
        if depth == len(self._open) - 1 or depth >= max(
            self._innermost(boundary_tags), 0
        ):
            for element in self._open[depth:]:
                element.end, element.end_text = len(self.elements), text_index
                self._depths[element.tag].pop()
            del self._open[depth:]

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=-1
        )

    def extract(
        self, rule: Rule, context_node: _Element, next_record_index: int
    ) -> list[dict] | str | None:
        """Evaluate a rule relative to `context_node`. Sibling searches stop at `next_record_index`."""
        matches, stop = [context_node], len(self.elements)
        for step in rule.select:
            stop = next_record_index if step.sibling else stop
            candidates = (
                self._siblings(matches, stop)
                if step.sibling
                else self._descendants(matches, stop)
            )
            matches = [
                element
                for element in candidates
                if element.tag == step.tag and element.passes(step)
            ]
        if rule.fields:
            record_ends = [element.index for element in matches[1:]] + [
                next_record_index
            ]
            return [
                {
                    name: self.extract(field_rule, element, record_end)
                    for name, field_rule in rule.fields.items()
                }
                for element, record_end in zip(matches, record_ends)
            ]
        if not matches:
            return None
        if rule.attribute:
            return matches[0].get(rule.attribute)
        text_nodes = self.texts[matches[0].first_text : matches[0].end_text]
        return SPACES.sub(" ", "".join(map(unescape, text_nodes))).strip(" ")

    def _descendants(
        self, context_nodes: Sequence[_Element], stop: int
    ) -> list[_Element]:
        descendants, visited_end = [], 0
        for node in context_nodes:
            descendants += self.elements[
                max(node.index + 1, visited_end) : min(node.end, stop)
            ]
            visited_end = max(visited_end, node.end)
        return descendants

    def _siblings(self, context_nodes: Sequence[_Element], stop: int) -> list[_Element]:
        first_index_by_parent = {
            node.parent: node.index for node in reversed(context_nodes)
        }
        candidates = self.elements[
            min(first_index_by_parent.values(), default=stop) : stop
        ]
        return [
            element
            for element in candidates
            if element.index > first_index_by_parent.get(element.parent, stop)
        ]
