"""Main text of web pages by a tree-structured graphical model over the DOM.

Every block element of a page is a node in one of three states: frame, content, or something
beside the content, such as menus and comments. What a node looks like (its tag, the words in
its class and id, its share of linked text, its length) speaks for some states; parents and
children mostly agree. Sum-product messages, passed once from the
leaves up and once from the root down, give each node's exact probability of being content.
Both kinds of potentials are learned from labelled pages.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import product
from math import exp

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkcast.llm.words import table
from sparkcast.session import ship_package

#: States of an element.
FRAME, CONTENT, BESIDE = range(3)
#: Attribute by which labelled pages mark elements as main text ("yes") or beside it ("no"), with all that they hold.
LABEL = "data-content"
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)(?:\]\]>|\Z)|<[!?][^>]*>"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")
#: Elements without content, and those whose content is not text of the page.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
HIDDEN = RAW | frozenset("head form button select option label nav".split())
#: Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: What an opening tag closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
#: Elements that say what they are for; those and elements with names may differ from what holds them.
SECTIONS = frozenset("article aside body footer form header html main nav section".split())
#: Opening one of these ends an open paragraph.
BLOCKS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                     "h4 h5 h6 header hr main nav ol p pre section table ul".split())


@dataclass
class Node:
    """A block element: its tag, parent, names, and characters of text and of linked text."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    label: str | None = None
    chars: int = 0
    linked: int = 0

    @property
    def apart(self) -> bool:
        return bool(self.names) or self.tag in SECTIONS


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements in page order, and runs of text with their element; "" marks a block's edge.

    Unclosed elements end where their parent does; end tags without a start are passed over.
    """
    nodes, texts, stack = [Node("#page", -1)], [], [0]
    at, size, in_link = 0, len(page), False

    def text(run: str) -> None:
        if run:
            run = html.unescape(run) if "&" in run else run
            texts.append((stack[-1], run))
            nodes[stack[-1]].chars += len(run)
            nodes[stack[-1]].linked += len(run) * in_link

    def close(k: int) -> None:
        nonlocal in_link
        texts.append((stack[-1], ""))
        del stack[k:]
        in_link = False

    while at < size:
        m = TOKEN.search(page, at)
        if m is None:
            text(page[at:])
            break
        text(page[at:m.start()])
        at = m.end()
        if m[1]:
            text(m[1])
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "br":
                texts.append((stack[-1], " "))
            elif tag == "a":
                in_link = not m[2]
            continue
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag == tag:
                    close(k)
                    break
            continue
        ends = CLOSES.get(tag, ())
        for k in range(len(stack) - 1, 0, -1):
            open_tag = nodes[stack[k]].tag
            if open_tag in ends or (open_tag == "p" and tag in BLOCKS_P):
                close(k)
                break
            if not ends or open_tag in HOLDS.get(tag, ()):
                break
        names, label = (), None
        if m[4].strip(" /\n"):
            found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(m[4])}
            names = tuple(p.lower() for k in ("class", "id", "role") for p in NAME_PART.findall(found.get(k, "")))
            label = found.get(LABEL)
        texts.append((stack[-1], ""))
        if tag in VOID:
            continue
        node = len(nodes)
        nodes.append(Node(tag, stack[-1], names, label))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else size
        elif not m[4].endswith("/"):
            stack.append(node)
    return nodes, texts


def features(nodes: list[Node]) -> list[list[str]]:
    """What each element looks like, as names of traits. Call once: texts are summed up the tree."""
    own = ["none" if not n.chars else "short" if n.chars < 60 else "long" for n in nodes]
    for k in range(len(nodes) - 1, 0, -1):
        n, up = nodes[k], nodes[nodes[k].parent]
        up.chars += n.chars
        up.linked += n.linked
    out = []
    for n, text in zip(nodes, own):
        share = 10 * n.linked // n.chars if n.chars else -1
        out.append([f"tag {n.tag}", f"links {'none' if share < 0 else 'few' if share < 3 else 'some' if share < 7 else 'most'}",
                    f"text {text}", *{f"name {p}" for p in n.names}])
    return out


@dataclass
class TreeModel:
    """Log potentials: ``looks[trait][state]`` and ``ties[kind][parent's state][child's state]``.

    The kind is 1 for children that have a name or a purpose of their own, else 0.
    """

    looks: dict[str, list[float]]
    ties: list[list[list[float]]]

    def marginals(self, nodes: list[Node], traits: list[list[str]]) -> tuple[list[list[float]], list[list[list[float]]]]:
        """Chances of each element's states given the whole tree, and of its parent's and its own together."""
        ties = [[[exp(x) for x in row] for row in kind] for kind in self.ties]
        up, sent = [], [[1.0] * 3]
        for ts in traits:
            a, b, c = (sum(x) for x in zip([0.0] * 3, *(self.looks[t] for t in ts if t in self.looks)))
            most = max(a, b, c)
            up.append([exp(a - most), exp(b - most), exp(c - most)])
        sent *= len(nodes)
        for k in range(len(nodes) - 1, 0, -1):  # children come after their parents
            a, b, c = up[k]
            x, y, z = (t[0] * a + t[1] * b + t[2] * c for t in ties[nodes[k].apart])
            sent[k] = x, y, z = x / (x + y + z), y / (x + y + z), z / (x + y + z)
            a, b, c = up[nodes[k].parent]
            a, b, c = a * x, b * y, c * z
            up[nodes[k].parent] = [a / (a + b + c), b / (a + b + c), c / (a + b + c)]
        total = sum(up[0])
        belief, both = [[x / total for x in up[0]]], [[[0.0] * 3] * 3]
        for k in range(1, len(nodes)):
            above = [b / s if s > 1e-300 else 0.0 for b, s in zip(belief[nodes[k].parent], sent[k])]
            pair = [[x * t * u for t, u in zip(row, up[k])] for x, row in zip(above, ties[nodes[k].apart])]
            total = sum(map(sum, pair))
            both.append([[x / total for x in row] for row in pair])
            belief.append([sum(col) for col in zip(*both[k])])
        return belief, both


def fit(pages: list[str], rounds: int = 40, rate: float = 0.5, decay: float = 0.0002) -> TreeModel:
    """Learn potentials from pages whose elements carry ``data-content``, which also holds for what is inside.

    Climbs the likelihood of the labels given the pages: each potential moves by how often it
    holds on the labelled tree less how often the model expects it to.
    """
    seen = []
    for page in pages:
        nodes, _ = parse(page)
        label = [FRAME] * len(nodes)
        for k, n in enumerate(nodes):
            label[k] = {"yes": CONTENT, "no": BESIDE}.get(n.label, label[n.parent] if k else FRAME)
        seen.append((nodes, features(nodes), label))
    model = TreeModel({}, [[[0.0] * 3 for _ in range(3)] for _ in range(2)])
    steps: dict[tuple, float] = {}

    def climb(weights: list[float], name: tuple, moves: list[float]) -> None:
        for i, g in enumerate(moves):
            steps[*name, i] = steps.get((*name, i), 1.0) + g * g
            weights[i] += rate * g / steps[*name, i] ** 0.5 - decay * weights[i]

    for _ in range(rounds):
        for nodes, traits, label in seen:
            belief, both = model.marginals(nodes, traits)
            looks: dict[str, list[float]] = {}
            ties = [[[0.0] * 3 for _ in range(3)] for _ in range(2)]
            for k, n in enumerate(nodes):
                for t in traits[k]:
                    moves = looks.setdefault(t, [0.0] * 3)
                    moves[label[k]] += 1
                    for i in range(3):
                        moves[i] -= belief[k][i]
                if k:
                    moves = ties[n.apart]
                    moves[label[n.parent]][label[k]] += 1
                    for i, j in product(range(3), repeat=2):
                        moves[i][j] -= both[k][i][j]
            for t, moves in looks.items():
                climb(model.looks.setdefault(t, [0.0] * 3), (t,), moves)
            for kind, i in product(range(2), range(3)):
                climb(model.ties[kind][i], (kind, i), ties[kind][i])
    return model


def labelled_pages() -> list[str]:
    """Labelled pages to learn from, made up for this purpose: common layouts around filler text.

    They vary the elements and class names that sites use for articles and for what surrounds them.
    """
    words = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et dolore magna".split()

    def filler(n: int, shift: int) -> str:
        return " ".join(words[(shift + i * 7) % len(words)] for i in range(n)) + "."

    bodies = [("article", ""), ("main", ""), ("div", "article-body"), ("div", "post content"), ("div", "entry-content"),
              ("section", "story text"), ("div", "main"), ("article", "post"), ("", ""), ("article", ""), ("div", "col"), ("div", "")]
    around = [("nav", "menu"), ("header", "site-header"), ("footer", "site-footer"), ("aside", "sidebar"), ("div", "ad"),
              ("div", "ads advert banner"), ("div", "cookie-notice consent"), ("div", "comments comment"), ("section", "comments"),
              ("div", "sidebar widget"), ("div", "nav navigation menu"), ("div", "footer copyright"), ("div", "header top"),
              ("div", "related recommended links"), ("div", "share social"), ("div", "newsletter subscribe signup"),
              ("div", "promo sponsored advertisement"), ("ul", "breadcrumb breadcrumbs"), ("div", "notice alert popup modal"),
              ("div", "login search"), ("ol", "comment-list replies reply"), ("div", "disqus thread"), ("div", "pagination pager")]
    out = []
    for k, ((tag, name), form) in enumerate(product(bodies, range(12))):
        sides = []
        for i in range(7):
            t, c = around[(k * 5 + i * 4) % len(around)]
            links = "".join(f'<li><a href="/{j}">{filler(1 + j % 3, j + i)}</a></li>' for j in range(5))
            plain = "".join(f"<p>{filler(5 + 13 * ((k + i + j) % 4), i)}</p>" for j in range(1 + k % 3))
            inner = (f"<ul>{links}</ul>", plain, filler(8 + 5 * (k % 3), i), f"<h2>{filler(2, k)}</h2>{plain}",
                     f"<h1>{filler(2, i)}</h1>", f"<div><b>{filler(2, k)}</b>{plain}</div>",
                     f"<article><h3>{filler(2, k)}</h3>{plain}</article>" if "comment" in c else plain)[(k + 2 * i) % 7]
            names = c.split()[:1 + (k + i) % 3]
            bare = t not in ("div", "section", "ul", "ol") and (k + i) % 2
            sides.append(f'<{t} {LABEL}="no"' + ("" if bare else f' class="{" ".join(names)}"') + f">{inner}</{t}>")
        parts = [f"<h1>{filler(6, k)}</h1>"] + [f"<p>{filler(4 + 23 * (i % 4), i + k)}</p>" for i in range(1 + form % 7)]
        if form % 2:
            parts.insert(2, f"<h{2 + k % 3}>{filler(4, k)}</h{2 + k % 3}>")
            parts.insert(3, f"<ul><li>{filler(9, 1)}</li><li>{filler(7, 2)}</li></ul>")
        if form % 3 == 1:
            parts += [f'<p>{filler(20, 3)} <a href="/x">{filler(2, 4)}</a> <b>{filler(5, 5)}</b></p>',
                      f"<blockquote>{filler(15, 6)}</blockquote>", f"<pre>{filler(5, 9)}</pre>",
                      f"<div><p>{filler(12, 2)}</p></div>", f"<table><tr><td>{filler(3, 7)}</td><td>{filler(2, 8)}</td></tr></table>"]
        if form % 4 == 2:  # links belong to an article too, in lists, in paragraphs of their own and in boxes
            links = "".join(f'<li><a href="/{j}">{filler(3 + j, j + k)}</a></li>' for j in range(1 + k % 4))
            parts += [f"<ul>{links}</ul>", f'<p><a href="/y">{filler(5, k)}</a></p>', f"<label>{filler(1, k)}</label>"][k % 2:2 + k % 2]
        elif form % 4 == 3:
            parts += [f'<p><a href="/z">{filler(6, k)}</a></p>', f'<div><a href="/w">{filler(1, k)}</a></div>'][:1 + k % 2]
        boxed = tag == "div" and name in ("", "col")
        name = f' class="{name}"' if name else ""
        if form % 3 == 2:  # something foreign within the article
            for at, side in ((2, sides[5]), (len(parts) + 1, sides[6])):
                parts.insert(at, side)
        whole = f'<{tag}{name} {LABEL}="yes">{"".join(parts)}</{tag}>'
        if not tag:  # a plain page without any frame around its text
            whole = "".join(re.sub(r"^<(\w+)\b(?! data)", rf'<\1 {LABEL}="yes"', p) for p in parts)
        if boxed:  # text in boxes whose names say nothing
            whole = f'<div class="container"><div class="row">{whole}</div></div>' if form % 2 else f"<div>{whole}</div>"
        wrap = ("<div class=\"wrapper container page\">", "</div>") if form % 2 else ("", "")
        out.append(f"<html><head><title>x</title></head><body>{wrap[0]}{''.join(sides[:3])}{whole}{''.join(sides[3:5])}{wrap[1]}</body></html>")
    return out


def main_text(page: str | None, model: TreeModel) -> str:
    """The page's main text, one line per block; "" for a null or empty page or one without any."""
    if not page:
        return ""
    nodes, texts = parse(page)
    content, _ = model.marginals(nodes, features(nodes))
    hidden = [False] * len(nodes)
    for k, n in enumerate(nodes):
        hidden[k] = n.tag in HIDDEN or (k > 0 and hidden[n.parent])
    blocks, run = [], []
    for n, text in [*texts, (0, "")]:
        if text:
            if content[n][CONTENT] >= 0.5 and not hidden[n]:
                run.append(text)
        elif run:
            line = SPACE.sub(" ", "".join(run)).strip()
            if line:
                blocks.append(line)
            run = []
    return "\n".join(blocks)


def extract_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``labelled`` are the pages to learn from; without it, the built-in ones. The model is a
    table of about a hundred numbers that goes to the tasks with the code.
    """
    ship_package(pages.sparkSession)
    model = fit(labelled if labelled is not None else labelled_pages())

    def run(batches):
        for b in batches:
            texts = [main_text(p, model) for p in b.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, folder, "pages"))
