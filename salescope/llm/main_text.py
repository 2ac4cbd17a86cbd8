"""The main text of web pages, by a graphical model over the tree of each page.

The nodes are a page's block elements and the runs of text directly inside them. Each node is part of
the article, outside it, or holds both. Two kinds of potentials, learned by counting in labelled
pages, judge a labelling: how well a node's own looks (tag, names, length, share of links) fit its
label, and how well its label fits that of its parent. One pass of messages from the leaves up and one
from the root down give the exact probability of every label (the sum-product algorithm on a tree), so
a short line inside an article is judged by the article around it.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.page_examples import example_page
from salescope.llm.rows import WHITE_SPACE

OUTSIDE, MIXED, MAIN = range(3)
EXAMPLES = 3000
# The model keeps at most this many looks, the commonest ones of the labelled pages.
MAX_LOOKS = 20_000
# Names are given on purpose and count most. Tags, lengths and links repeat from neighbour to neighbour,
# as in the comments below an article, so they count less.
NAME_WEIGHT, LOOK_WEIGHT = 2.0, 0.3

# Elements that start and end a block of text. All others are part of the text around them.
BLOCKS = frozenset("""html body address article aside blockquote button caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol optgroup option p
pre search section select summary table tbody td tfoot th thead tr ul""".split())
# Their text is never shown as text.
UNSEEN = frozenset("head iframe noembed noframes object script style svg template textarea title".split())
# An opening tag ends these open elements, unless one of the listed containers lies in between.
IMPLIED_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
                "td": ("td th", "table tr"), "th": ("td th", "table tr"), "option": ("option", "select")}

_SPACE = re.compile(WHITE_SPACE)
_NAME = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """The nodes of a page in page order, so parents come before their children: `parents`, `looks`
    (a list of strings for each node), `texts` (None for elements) and `marks` (of labelled pages).
    Takes any text: what isn't closed ends with its parent, what was never opened is ignored."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.looks, self.texts, self.marks = [], [], [], []
        self.letters, self.linked = [], []  # of all text below a node, and of the links in it
        self.open: list[tuple[str, int]] = []
        self.run, self.run_linked, self.link, self.unseen = [], 0, False, []
        self._add([], None, "")
        self.feed(html)
        self.close()
        self._end_run()
        self._sum_up()

    def _add(self, looks: list[str], text, mark: str) -> None:
        parent = self.open[-1][1] if self.open else 0
        self.parents.append(parent if self.parents else -1)
        self.looks.append(looks)
        self.texts.append(text)
        self.marks.append(mark or (self.marks[parent] if self.marks else ""))
        self.letters.append(0)
        self.linked.append(0)

    def _end_run(self) -> None:
        text = _SPACE.sub(" ", "".join(self.run)).strip(" ")
        if text:
            tag = self.open[-1][0] if self.open else "html"
            self._add([f"text in {tag}", f"ends {text[-1] in '.!?:;…。！？'}", f"words {min(text.count(' ') + 1, 64).bit_length()}"], text, "")
            self.letters[-1], self.linked[-1] = len(text), min(self.run_linked, len(text))
        self.run, self.run_linked = [], 0

    def _pop(self, tags, barriers=()) -> None:
        """End the innermost open element among `tags`, with all inside it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in barriers:
                return

    def handle_starttag(self, tag: str, attributes) -> None:
        if tag == "body":
            self.unseen = []
        if tag in UNSEEN:
            self.unseen.append(tag)
        elif tag == "a":
            self.link = True
        elif tag in ("br", "hr"):
            self.run.append("\n")
        if tag not in BLOCKS or self.unseen:
            return
        self._end_run()
        self._pop(("p",), ("td", "th", "button", "table"))
        if tag in IMPLIED_ENDS:
            ended, barriers = IMPLIED_ENDS[tag]
            self._pop(ended.split(), barriers.split())
        named = {name: (value or "").lower() for name, value in attributes}
        words = _NAME.findall(" ".join(named.get(name, "") for name in ("class", "id", "role", "itemprop")))
        self._add([f"tag {tag}", *{f"name {word}" for word in words}], None, named.get("data-part", ""))
        self.open.append((tag, len(self.parents) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag):]
        elif tag == "a":
            self.link = False
        elif tag in BLOCKS and not self.unseen:
            self._end_run()
            # The ends of page and body are often early or repeated; what follows still belongs to them.
            if tag not in ("html", "body"):
                self._pop((tag,), ("td", "th") if tag not in ("td", "th", "tr", "table", "tbody", "thead", "tfoot") else ())

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            if self.link:
                self.run_linked += len(data)

    def _sum_up(self) -> None:
        """Add how much text every element holds to its looks, and how much of its text is links to the
        tag of every node: a list of links is a menu, another list may be part of an article."""
        for node in range(len(self.parents) - 1, 0, -1):
            self.letters[self.parents[node]] += self.letters[node]
            self.linked[self.parents[node]] += self.linked[node]
        for node, (letters, linked) in enumerate(zip(self.letters, self.linked)):
            self.looks[node][:1] = [f"{look}, links {round(3 * linked / letters) if letters else 'none'}"
                                    for look in self.looks[node][:1]]
            if self.texts[node] is None:
                self.looks[node].append(f"letters {min(letters, 4096).bit_length() // 2}")

    def labels(self) -> list[int]:
        """What the marks of a labelled page say about each node."""
        found = [MAIN if mark == "main" else OUTSIDE for mark in self.marks]
        for node in range(len(found) - 1, 0, -1):
            parent = self.parents[node]
            if found[node] != OUTSIDE and found[parent] == OUTSIDE and self.marks[parent] != "other":
                found[parent] = MIXED
        return found


@dataclass
class LayoutModel:
    """The potentials: `looks` maps each look to a factor per label, `steps[parent][child]` holds the
    chance of a child's label, `root` that of the page's."""

    looks: dict[str, tuple[float, float, float]]
    steps: list[list[float]]
    root: list[float]

    def _own(self, looks: list[str]) -> list[float]:
        a = b = c = 1.0
        for look in looks:
            factors = self.looks.get(look)
            if factors:
                a, b, c = a * factors[0], b * factors[1], c * factors[2]
        top = max(a, b, c)
        return [max(a / top, 1e-30), max(b / top, 1e-30), max(c / top, 1e-30)]

    def main_probabilities(self, tree: PageTree) -> list[float]:
        """For each node the probability that it is part of the article."""
        parents, (from_outside, from_mixed, from_main) = tree.parents, self.steps
        beliefs = [self._own(looks) for looks in tree.looks]
        upward = [None] * len(parents)
        # Children first: each tells its parent how likely what lies below is under each label of it.
        for node in range(len(parents) - 1, 0, -1):
            x, y, z = beliefs[node]
            sent = [row[0] * x + row[1] * y + row[2] * z for row in (from_outside, from_mixed, from_main)]
            top = max(sent)
            upward[node] = sent = [value / top for value in sent]
            parent = beliefs[parents[node]]
            joined = [parent[0] * sent[0], parent[1] * sent[1], parent[2] * sent[2]]
            top = max(joined)
            beliefs[parents[node]] = [max(value / top, 1e-200) for value in joined]
        # Parents first: each tells its children what all the rest of the page says about them.
        for node in range(len(parents)):
            if node:
                told = beliefs[parents[node]]
                x, y, z = (value / sent for value, sent in zip(told, upward[node]))
                heard = [from_outside[k] * x + from_mixed[k] * y + from_main[k] * z for k in range(3)]
            else:
                heard = self.root
            joined = [belief * value for belief, value in zip(beliefs[node], heard)]
            whole = sum(joined)
            beliefs[node] = [value / whole for value in joined]
        return [belief[MAIN] for belief in beliefs]

    def text(self, html: str) -> str:
        """The texts that are more likely part of the article than not, one per line."""
        tree = PageTree(html)
        return "\n".join(text for text, chance in zip(tree.texts, self.main_probabilities(tree))
                         if text is not None and chance >= 0.5)


def example_pages(spark: SparkSession, pages: int = EXAMPLES) -> DataFrame:
    """The labelled pages that come with the library: one column `html`."""
    example = F.udf(lambda number: example_page(number), "string")
    return spark.range(pages).select(example("id").alias("html"))


def learn_layouts(labelled: DataFrame, html_col: str = "html") -> LayoutModel:
    """A model of pages whose articles carry the attribute data-part="main", and anything inside them
    that isn't theirs data-part="other". Pages are counted in Spark; at most MAX_LOOKS looks and the nine
    pairs of labels reach the driver. Null pages are ignored."""
    def count(batches):
        for batch in batches:
            counts = Counter()
            for html in batch["html"]:
                tree = PageTree(html)
                labels = tree.labels()
                for node, label in enumerate(labels):
                    parent = labels[tree.parents[node]] if node else -1
                    counts[f"label {parent}", label] += 1
                    counts.update((look, label) for look in tree.looks[node])
            yield pd.DataFrame([(look, label, n) for (look, label), n in counts.items()], columns=["look", "label", "n"])

    pages = labelled.select(F.col(html_col).alias("html")).filter("html IS NOT NULL")
    totals = pages.mapInPandas(count, "look string, label int, n long").groupBy("look").pivot("label", [0, 1, 2]).sum("n")
    rows = totals.fillna(0).orderBy(~F.col("look").startswith("label "), F.desc(F.expr("`0` + `1` + `2`")), "look").limit(MAX_LOOKS)
    found = {row["look"]: [row["0"], row["1"], row["2"]] for row in rows.collect()}
    pairs = [[n + 0.5 for n in found.pop(f"label {parent}", (0, 0, 0))] for parent in (-1, OUTSIDE, MIXED, MAIN)]
    per_label = [sum(row[label] for row in pairs) for label in range(3)]
    # A look's factor is how often nodes of a label have it; what matters is its ratio between labels.
    looks = {}
    for look, counts in found.items():
        weight = NAME_WEIGHT if look.startswith("name ") else LOOK_WEIGHT
        looks[look] = tuple(((n + 0.5) / of) ** weight for n, of in zip(counts, per_label))
    root, *steps = [[n / sum(row) for n in row] for row in pairs]
    return LayoutModel(looks, steps, root)


def extract_text(pages: DataFrame, model: LayoutModel, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """`pages` with `text_col`: the blocks of the main text in page order, one per line, with character
    references decoded and each run of white space turned into one space.

    Pages that are null, empty or without an article have an empty text. Rows stay as they are,
    repeated or not; a column already called `text_col` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(htmls: pd.Series) -> pd.Series:
        return htmls.map(shared.value.text)

    return pages.withColumn(text_col, text(F.coalesce(F.col(html_col), F.lit(""))))
