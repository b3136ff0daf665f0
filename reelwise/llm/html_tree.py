"""Parse real-world HTML into an element tree, inferring omitted optional tags."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements nested deeper than this stay empty; their text is added to the deepest open element.
MAX_DEPTH = 128

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
TABLE_CELL_TAGS = frozenset({"td", "th"})
TABLE_SECTION_TAGS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PART_TAGS = TABLE_CELL_TAGS | TABLE_SECTION_TAGS | {"caption", "tr"}
BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li main nav p pre search section summary table"
    " xmp".split()
).union(HEADING_TAGS, LIST_TAGS)
SCOPE_TAGS = TABLE_CELL_TAGS | {"caption", "object", "table", "template"}
LIST_ITEM_SCOPE_TAGS = SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}
TABLE_SCOPE_TAGS = frozenset({"table", "template"})
FOREIGN_TAGS = frozenset({"math", "svg"})
IGNORED_TAGS = frozenset({"body", "colgroup", "head", "html"})

# Maps a start tag to the open elements it implicitly closes and the scope boundaries of the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, LIST_ITEM_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(TABLE_CELL_TAGS, (TABLE_CELL_TAGS | {"caption"}, TABLE_SCOPE_TAGS)),
    "tr": ({"tr", "caption"}, TABLE_SCOPE_TAGS),
    "table": ({"table"}, TABLE_CELL_TAGS | {"caption", "template"}),
    **dict.fromkeys(
        TABLE_SECTION_TAGS | {"caption"},
        (TABLE_SECTION_TAGS | {"caption"}, TABLE_SCOPE_TAGS),
    ),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
    **{
        tag: ({tag}, SCOPE_TAGS | BLOCK_TAGS)
        for tag in ("a", "button", "optgroup", "option")
    },
}
IMPLIED_PARENT_TAGS = {
    "td": ("tr", {"tr"}),
    "th": ("tr", {"tr"}),
    "tr": ("tbody", TABLE_SECTION_TAGS),
}

MARKUP = re.compile(
    r"""<(?: (?P<closes>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) (?: > | \Z )
         | !-- (?: -?> | .*? (?: --!?> | \Z ) )
         | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8}+)[0-9]*+")


@dataclass
class Element:
    """An HTML element with its attributes, child elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class HtmlTree:
    """A parsed page: the element tree under ``root``, its first ``title`` and its style sheets."""

    def __init__(self, html: str):
        self.root = Element("body")
        self.title = None
        self.styles = []
        self._open = [self.root]
        html = (
            html.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
        )
        html, position = html.replace("\0", ""), 0
        while markup := MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if not tag or tag in IGNORED_TAGS:
                continue
            if markup["closes"]:
                self._end(tag)
            else:
                element = self._start(tag, markup["attributes"])
                if tag in RAW_TEXT_TAGS and element is self._open[-1]:
                    position = self._read_raw_text(element, html, position)
        self._add_text(html[position:])

    def _start(self, tag: str, attributes: str = "") -> Element | None:
        if tag in TABLE_PART_TAGS and not self._find({"table"}, TABLE_SCOPE_TAGS):
            return None
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in TABLE_PART_TAGS:
            del self._open[self._find(TABLE_SECTION_TAGS | {"table", "tr"}, ()) + 1 :]
        if (
            tag in IMPLIED_PARENT_TAGS
            and self._open[-1].tag not in IMPLIED_PARENT_TAGS[tag][1]
        ):
            self._start(IMPLIED_PARENT_TAGS[tag][0])
        attribute_matches = reversed(ATTRIBUTE.findall(attributes))
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        self._attach(element)
        self._open.append(element)
        too_deep = (
            len(self._open) > MAX_DEPTH
            and tag not in TABLE_PART_TAGS
            and tag not in RAW_TEXT_TAGS
        )
        if (
            tag in VOID_TAGS
            or too_deep
            or attributes.endswith("/")
            and self._find(FOREIGN_TAGS, ())
        ):
            self._open.pop()
        return element

    def _end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._find({"p"}, SCOPE_TAGS):
            self._start(tag)
        if tag in TABLE_PART_TAGS or tag in TABLE_SCOPE_TAGS:
            self._close({tag}, () if tag == "template" else TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS:
            limits = SCOPE_TAGS | LIST_TAGS if tag == "li" else SCOPE_TAGS
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, limits)
        elif depth := self._find({tag}, SCOPE_TAGS):
            # Block elements opened inside a misnested inline element stay open.
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _read_raw_text(self, element: Element, html: str, start: int) -> int:
        end_tag = re.compile(rf"</{element.tag}[\s/>]", re.IGNORECASE).search(
            html, start
        )
        end = end_tag.start() if end_tag else len(html)
        text = (
            _decode_entities(html[start:end])
            if element.tag in ("textarea", "title")
            else html[start:end]
        )
        element.children.append(text)
        if element.tag == "style" and not self._find({"template"}, ()):
            if element.attributes.get("media", "").lower() in ("", "all", "screen"):
                self.styles.append(text)
        elif (
            element.tag == "title"
            and self.title is None
            and not self._find(FOREIGN_TAGS, ())
        ):
            self.title = " ".join(text.split())
        return end

    def _add_text(self, text: str) -> None:
        if text:
            self._attach(_decode_entities(text))

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element. Content between cells is moved before its table."""
        parent = self._open[-1]
        between_cells = parent.tag in TABLE_SECTION_TAGS or parent.tag in (
            "table",
            "tr",
        )
        if between_cells and (isinstance(node, str) or node.tag not in TABLE_PART_TAGS):
            self._open[self._find({"table"}, ()) - 1].children.insert(-1, node)
        else:
            parent.children.append(node)

    def _close(self, tags: frozenset | set, limits: frozenset | tuple) -> None:
        if depth := self._find(tags, limits):
            del self._open[depth:]

    def _find(self, tags: frozenset | set, limits: frozenset | tuple) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope.

        The search stops at the first element whose tag is in ``limits``.
        """
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in limits:
                break
        return 0


def _decode_entities(text: str) -> str:
    return unescape(OVERLONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text
