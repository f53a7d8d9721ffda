"""Extract the main text of web pages by classifying text blocks with a bidirectional LSTM.

A page is parsed into a sequence of leaf blocks. Each block's features are its tag path, hashed words and
position in the page, and the network labels it using context from both directions (following
Leonhardt, Anand and Khosla, 2020). No manual labels are needed. Training uses a bounded sample of
the pages: those whose markup identifies the article, plus synthetic pages that reuse the sampled text in
layouts with little or no semantic markup. Extraction is a single pass over the pages with no shuffle.
"""

import html
import io
import math
import random
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger.llm.batches import split_batches_by_bytes, hash_words
from parcel_ledger.sources.folders import list_current_folders, next_write_folder

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
       |(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?<!/)>?(.*?)(?:</\1[^>]*+>?|\Z)
       |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
       |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
# Class names such as has-sidebar describe the surrounding layout, not the element itself.
LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
DISPLAY_NONE_PATTERN = re.compile(r"(?:^|;)\s*+display\s*+:\s*+none", re.IGNORECASE)

# HTML elements that start a new block, have no end tag, or render no text, respectively.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Start tag -> (sibling tags it implicitly closes, container tags that prevent this when nested in between).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}


class PageRegion(NamedTuple):
    """A page region's semantic tag, the class, id or role keywords that identify it, and its boilerplate phrases."""

    tag: str
    names: str
    phrases: str


PAGE_REGIONS = {
    "article": PageRegion("article", "article main content post entry story", ""),
    "menu": PageRegion(
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination",
        "Home|About us|Contact|Next",
    ),
    "header": PageRegion(
        "header", "header masthead topbar logo brand", "Log in|Skip to content"
    ),
    "footer": PageRegion(
        "footer",
        "footer foot contentinfo copyright legal",
        "© All rights reserved.|Privacy policy|Terms",
    ),
    "sidebar": PageRegion(
        "aside",
        "sidebar side aside complementary widget widgets related popular",
        "Related|Read more",
    ),
    "notice": PageRegion(
        "dialog",
        "cookie cookies consent notice alert dialog popup modal",
        "We use cookies.|Accept|Close",
    ),
    "advert": PageRegion(
        "aside",
        "ad ads advert advertisement banner promo sponsor sponsored",
        "Advertisement|Sponsored",
    ),
    "form": PageRegion(
        "form",
        "form search newsletter subscribe signup login",
        "Subscribe|Sign up|Search|Email",
    ),
    "sharing": PageRegion("menu", "share sharing social tags", "Share|Follow us|Print"),
    "comments": PageRegion(
        "section",
        "comments comment commentlist replies reply discussion",
        "Comments|Reply|says:|wrote:",
    ),
}
# Ambiguous region keywords that can also be the topic of an article section, e.g. id="side-effects".
TOPIC_NAMES = (
    "advertisement alert brand consent cookie cookies copyright dialog discussion foot form legal navigation notice "
    "popular related reply search share sharing side social sponsor tags"
).split()

PATH_NAMES = [
    *sorted(BLOCK_TAGS),
    "a",
    "span",
    ".topic",
    *(f".{region_name}" for region_name in PAGE_REGIONS),
]
PATH_BITS = {name: 1 << bit for bit, name in enumerate(PATH_NAMES)}
NAME_BITS = {
    name: PATH_BITS[f".{region_name}"]
    for region_name, region in PAGE_REGIONS.items()
    for name in region.names.split()
}
BOILERPLATE_BITS = sum(
    PATH_BITS[name]
    for name in (
        *"nav footer aside dialog form menu button".split(),
        *(f".{region_name}" for region_name in PAGE_REGIONS),
    )
    if name not in (".article", ".header")
)

NUM_POSITION_FEATURES = 13
WORD_BUCKETS = 256
INPUT_DIM = 2 * len(PATH_BITS) + NUM_POSITION_FEATURES + WORD_BUCKETS
EMBEDDING_DIM = 48
HIDDEN_DIM = 16
# Maximum number of blocks whose feature vectors are held in memory at once.
MAX_BLOCKS_PER_BATCH = 8192

# Training weight of a sampled page relative to a synthetic page.
SAMPLED_PAGE_WEIGHT = 3
# Private Use Area character that prefixes every article block in a synthetic page.
ARTICLE_MARKER = "\ue000"


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element. `own` is its `PATH_BITS` bitmask, and `path` also includes the bits of its ancestors."""

    tag: str
    parent: "Element | None"
    depth: int
    own: int
    path: int
    hidden: bool
    # Block index range [first, stop), and the count of non-link characters in the element and its children.
    first: int
    stop: float = math.inf
    prose: int = 0


class TextBlock(NamedTuple):
    """Text between block tags, with its tag path bitmask, local bitmask (`near`) and position features (`place`)."""

    text: str
    path: int
    near: int
    place: tuple[float, ...]


def is_marked_as_article(path: int) -> bool:
    """Return whether a tag path contains an `article` element and no element flagged as boilerplate."""
    return bool(path & PATH_BITS["article"]) and not path & BOILERPLATE_BITS


def _parse_attributes(tag: str, attributes: str) -> tuple[int, bool]:
    """Return the `PATH_BITS` mask derived from an element's attributes, and whether the element is hidden.

    A keyword in an id or a section's class may be a topic. It then sets only the topic bit, leaving the model to decide.
    """
    bits, is_hidden = 0, False
    for attribute, *value_groups in ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        value = "".join(value_groups)
        if attribute in ("class", "id", "role", "itemprop"):
            may_be_topic = attribute == "id" or (attribute, tag) == ("class", "section")
            for name in map(
                str.lower,
                re.findall("[A-Z]?[a-z]+", LAYOUT_MODIFIER_PATTERN.sub("", value)),
            ):
                bits |= (
                    PATH_BITS[".topic"]
                    if may_be_topic and name in TOPIC_NAMES
                    else NAME_BITS.get(name, 0)
                )
        elif attribute == "style":
            is_hidden = is_hidden or DISPLAY_NONE_PATTERN.search(value) is not None
        else:
            is_hidden = (
                is_hidden
                or attribute == "hidden"
                or (attribute, value.lower()) == ("aria-hidden", "true")
            )
    return bits, is_hidden


def extract_text_blocks(page: str) -> list[TextBlock]:
    """Parse a page into blocks of visible text, decoding character references and collapsing whitespace.

    Malformed markup is tolerated: missing end tags are inferred as in browsers, and unmatched ones are ignored.
    """
    element = root = Element("", None, 0, 0, 0, False, 0)
    open_elements: dict[str, list[Element]] = {}
    elements, leaves, text_buffer, title = [], [], [], ""
    owner, link_chars, common_ancestor_depth, after_break = None, 0, 0, False

    def flush_block() -> None:
        nonlocal owner, link_chars, common_ancestor_depth
        if owner and (text := " ".join("".join(text_buffer).split())):
            leaves.append(
                (text, owner, min(link_chars, len(text)), common_ancestor_depth)
            )
            common_ancestor_depth = owner.depth
        text_buffer.clear()
        owner, link_chars = None, 0

    def close_element(target: Element) -> None:
        nonlocal element, common_ancestor_depth
        while element.depth >= target.depth:
            open_elements[element.tag].pop().stop = len(leaves) + (owner is not None)
            element = element.parent
        if owner is None:
            common_ancestor_depth = min(common_ancestor_depth, element.depth)

    def find_innermost(tags: tuple[str, ...]) -> Element:
        return max(
            [root, *(open_elements[tag][-1] for tag in tags if open_elements.get(tag))],
            key=lambda e: e.depth,
        )

    tokens = iter([*MARKUP_PATTERN.split(page), None, None, None, None, None])
    for text, raw_tag, raw_text, closing_slash, tag, attributes in zip(*[tokens] * 6):
        if text and not element.hidden:
            text_buffer.append(
                html.unescape(re.sub(r"&#0*(\d{1,9})\d*", r"&#\1", text))
                if "&" in text
                else text
            )
            if not text.isspace():
                owner, after_break = (
                    element if owner is None or element.depth < owner.depth else owner
                ), False
                link_chars += len(text) if element.path & PATH_BITS["a"] else 0
        if raw_tag and not title and raw_tag.lower() == "title":
            title = " ".join(raw_text.split("&")[0].split())
        if not tag:
            continue

        tag = tag.lower()
        if tag in BLOCK_TAGS or (tag == "br" and after_break):
            flush_block()
        if tag == "br":
            text_buffer.append(" ")
            after_break = True
        elif closing_slash:
            if open_elements.get(tag):
                close_element(open_elements[tag][-1])
        else:
            if tag in BLOCK_TAGS and tag != "button" and open_elements.get("p"):
                close_element(open_elements["p"][-1])
            if tag in IMPLIED_END_TAGS and any(
                map(open_elements.get, IMPLIED_END_TAGS[tag][0])
            ):
                sibling, container = map(find_innermost, IMPLIED_END_TAGS[tag])
                if sibling.depth > container.depth:
                    close_element(sibling)
            is_self_closing = attributes.endswith("/") and (
                tag in HIDDEN_TAGS or SELF_CLOSING_PATTERN.search(attributes[-2:])
            )
            if tag not in VOID_TAGS and not is_self_closing:
                own_bits, is_hidden = (
                    PATH_BITS.get(tag, 0),
                    element.hidden or tag in HIDDEN_TAGS,
                )
                if attributes and tag not in ("html", "body", "a"):
                    attribute_bits, hidden_by_attribute = _parse_attributes(
                        tag, attributes
                    )
                    own_bits, is_hidden = (
                        own_bits | attribute_bits,
                        is_hidden or hidden_by_attribute,
                    )
                element = Element(
                    tag,
                    element,
                    element.depth + 1,
                    own_bits,
                    element.path | own_bits,
                    is_hidden,
                    len(leaves),
                )
                open_elements.setdefault(tag, []).append(element)
                elements.append(element)
    flush_block()
    _clear_wrapper_flags(elements, leaves)
    return _add_position_features(leaves, title)


def _clear_wrapper_flags(
    elements: list[Element], leaves: list[tuple[str, Element, int, int]]
) -> None:
    """Clear boilerplate flags on headline wrappers that are `article` or `main`, or contain most of the non-link text.

    A form wrapping the whole page, or a class such as sidebar-right, does not make the text inside boilerplate.
    """
    prose_offsets = [
        0,
        *accumulate(len(text) - link_chars for text, _, link_chars, _ in leaves),
    ]
    wrapper = next(
        (owner for _, owner, _, _ in reversed(leaves) if owner.tag == "h1"), None
    )
    if wrapper is None or not wrapper.path & BOILERPLATE_BITS:
        return
    while wrapper:
        prose_chars = (
            prose_offsets[min(wrapper.stop, len(leaves))] - prose_offsets[wrapper.first]
        )
        if wrapper.tag in ("article", "main") or 2 * prose_chars > prose_offsets[-1]:
            wrapper.own &= ~BOILERPLATE_BITS
        wrapper = wrapper.parent
    for element in elements:
        element.path = element.parent.path | element.own


def _add_position_features(
    leaves: list[tuple[str, Element, int, int]], title: str
) -> list[TextBlock]:
    """Build blocks with features relative to the previous leaf, the headline, and the element with the most non-link text."""
    if not leaves:
        return []
    parents = [owner.parent or owner for _, owner, _, _ in leaves]
    for (text, _, link_chars, _), parent in zip(leaves, parents):
        parent.prose += len(text) - link_chars
    densest_parent = max(parents, key=lambda parent: parent.prose)
    sibling_counts = Counter(parents)
    headline_parents = [
        parent for (_, owner, _, _), parent in zip(leaves, parents) if owner.tag == "h1"
    ]

    blocks, previous_depth = [], 0
    for index, ((text, owner, link_chars, common_ancestor_depth), parent) in enumerate(
        zip(leaves, parents)
    ):
        prefix = text.removeprefix(ARTICLE_MARKER)[:24]
        position_features = (
            min(math.log(len(text)), 7) / 4,
            link_chars / len(text),
            text[-1] in ".!?",
            bool(title) and (title.startswith(prefix) or prefix.startswith(title)),
            min(previous_depth - common_ancestor_depth, 4) / 2,
            min(owner.depth - common_ancestor_depth, 4) / 2,
            math.sqrt(parent.prose / max(densest_parent.prose, 1)),
            min(sibling_counts[parent], 8) / 8,
            parent is densest_parent,
            densest_parent.first <= index < densest_parent.stop,
            index >= densest_parent.stop,
            bool(headline_parents) and parent is headline_parents[-1],
            bool(headline_parents)
            and headline_parents[-1].first <= index < headline_parents[-1].stop,
        )
        blocks.append(
            TextBlock(
                text,
                owner.path,
                owner.own | (0 if owner.tag in BLOCK_TAGS else parent.own),
                position_features,
            )
        )
        previous_depth = owner.depth
    return blocks


def featurize_blocks(blocks: list[TextBlock]) -> np.ndarray:
    """Return one row per block: tag path bits, local bits, position features, and square roots of hashed term frequencies."""
    texts, path_masks, local_masks, position_features = zip(*blocks)
    hashes, offsets = hash_words(
        pa.array(
            [text.removeprefix(ARTICLE_MARKER) for text in texts], pa.large_string()
        )
    )
    n_words = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, n_words) + (
        hashes % WORD_BUCKETS
    ).view(np.int64)
    term_freqs = (
        np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS)
        .reshape(len(blocks), -1)
        .astype(np.float32)
    )
    term_freqs /= np.maximum(n_words, 4, dtype=np.float32)[:, None]
    bits = [
        np.array(masks)[:, None] >> np.arange(len(PATH_BITS)) & 1
        for masks in (path_masks, local_masks)
    ]
    return np.hstack(
        [*bits, np.array(position_features), np.sqrt(term_freqs)], dtype=np.float32
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class BlockLabeller:
    """Block classifier with a ReLU embedding, forward and backward LSTMs, and a logistic output over all three.

    Pages are concatenated into one matrix. Time step t processes the t-th block of every page that has one,
    longest pages first, so no padding is needed.
    """

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {
            "embed": (INPUT_DIM, EMBEDDING_DIM),
            "output": (EMBEDDING_DIM + 2 * HIDDEN_DIM, 1),
        }
        for direction in ("forward", "backward"):
            shapes |= {
                direction: (EMBEDDING_DIM, 4 * HIDDEN_DIM),
                f"{direction} recurrent": (HIDDEN_DIM, 4 * HIDDEN_DIM),
            }
        self.weights = {
            name: rng.normal(0, 0.12, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        self.weights["embed"][-WORD_BUCKETS:] = 0
        for name in ("embed", "output", "forward", "backward"):
            self.weights[f"{name} bias"] = np.zeros(shapes[name][1], np.float32)

    def to_bytes(self) -> bytes:
        """Serialize the weights as a NumPy archive so that a fitted labeller can be persisted."""
        archive = io.BytesIO()
        np.savez(archive, **self.weights)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "BlockLabeller":
        labeller = cls()
        labeller.weights = dict(np.load(io.BytesIO(archive)))
        return labeller

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            features @ self.weights["embed"] + self.weights["embed bias"], 0
        )

    def recur(
        self,
        direction: str,
        embeddings: np.ndarray,
        lengths: np.ndarray,
        tape: list | None,
    ) -> np.ndarray:
        """Return the LSTM hidden state for each block. If `tape` is given, record each step on it for backpropagation."""
        order = np.argsort(-lengths, kind="stable")
        stops = np.cumsum(lengths)[order]
        lengths = lengths[order]
        start_rows, stride = (
            (stops - lengths, 1) if direction == "forward" else (stops - 1, -1)
        )
        inputs = (
            embeddings @ self.weights[direction] + self.weights[f"{direction} bias"]
        )
        outputs = np.empty((len(embeddings), HIDDEN_DIM), embeddings.dtype)
        hidden = cell = np.zeros((len(lengths), HIDDEN_DIM), embeddings.dtype)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            rows = start_rows[:n_active] + stride * step
            prev_hidden = hidden[:n_active]
            prev_cell = cell[:n_active]
            gates = _sigmoid(
                inputs[rows] + prev_hidden @ self.weights[f"{direction} recurrent"]
            )
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                n_active, 4, HIDDEN_DIM
            ).swapaxes(0, 1)
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            cell_tanh = np.tanh(cell)
            outputs[rows] = hidden = output_gate * cell_tanh
            if tape is not None:
                tape.append((rows, prev_hidden, prev_cell, gates, cell_tanh))
        return outputs

    def read(
        self, embeddings: np.ndarray, lengths: np.ndarray, tapes: dict[str, list]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning each block's main-text probability and the states fed to the output layer."""
        context = [
            self.recur(direction, embeddings, lengths, tapes.get(direction))
            for direction in ("forward", "backward")
        ]
        states = np.hstack([embeddings, *context])
        return (
            _sigmoid(states @ self.weights["output"] + self.weights["output bias"])[
                :, 0
            ],
            states,
        )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean logistic loss using backpropagation through time."""
        embeddings = self.embed(features)
        tapes = {"forward": [], "backward": []}
        probabilities, states = self.read(embeddings, lengths, tapes)
        d_logits = ((probabilities - labels) / len(labels))[:, None]
        grads = {"output": states.T @ d_logits, "output bias": d_logits.sum(axis=0)}
        d_embeddings, *d_context = np.split(
            d_logits @ self.weights["output"].T,
            [EMBEDDING_DIM, EMBEDDING_DIM + HIDDEN_DIM],
            axis=1,
        )

        for (direction, tape), d_outputs in zip(tapes.items(), d_context):
            d_inputs = np.empty((len(features), 4 * HIDDEN_DIM), embeddings.dtype)
            prev_hidden_states = np.empty_like(d_outputs)
            d_next_hidden, d_next_cell = np.zeros(
                (2, len(lengths), HIDDEN_DIM), embeddings.dtype
            )
            for rows, prev_hidden, prev_cell, gates, cell_tanh in reversed(tape):
                n_active = len(rows)
                input_gate, forget_gate, output_gate, candidate = gates.reshape(
                    n_active, 4, HIDDEN_DIM
                ).swapaxes(0, 1)
                d_hidden = d_outputs[rows] + d_next_hidden[:n_active]
                d_cell = d_next_cell[:n_active] + d_hidden * output_gate * (
                    1 - cell_tanh * cell_tanh
                )
                d_gates = [
                    d_cell * (2 * candidate - 1),
                    d_cell * prev_cell,
                    d_hidden * cell_tanh,
                    2 * d_cell * input_gate,
                ]
                d_inputs[rows] = d_input = (
                    np.concatenate(d_gates, axis=1) * gates * (1 - gates)
                )
                d_next_hidden[:n_active] = (
                    d_input @ self.weights[f"{direction} recurrent"].T
                )
                d_next_cell[:n_active], prev_hidden_states[rows] = (
                    d_cell * forget_gate,
                    prev_hidden,
                )
            grads[direction], grads[f"{direction} bias"] = (
                embeddings.T @ d_inputs,
                d_inputs.sum(axis=0),
            )
            grads[f"{direction} recurrent"] = prev_hidden_states.T @ d_inputs
            d_embeddings = d_embeddings + d_inputs @ self.weights[direction].T
        d_embeddings = d_embeddings * (embeddings > 0)
        return grads | {
            "embed": features.T @ d_embeddings,
            "embed bias": d_embeddings.sum(axis=0),
        }

    def fit(
        self,
        pages: list[tuple[list[TextBlock], list[bool]]],
        steps: int,
        batch_size: int = 32,
    ) -> None:
        """Train with Adam. Word features get dropout and stronger weight decay so that the model relies mainly on layout."""
        rng = np.random.default_rng(0)
        examples = [
            (featurize_blocks(blocks).astype(np.float16), np.float32(labels))
            for blocks, labels in pages
        ]
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            features, labels = zip(
                *(
                    examples[index]
                    for index in rng.integers(len(examples), size=batch_size)
                )
            )
            lengths = np.array([len(page_labels) for page_labels in labels])
            features = np.concatenate(features, dtype=np.float32)
            features[rng.random(len(features)) < 0.5, -WORD_BUCKETS:] = 0
            learning_rate = (
                0.02
                * (1 - (step - 1) / steps)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                features, lengths, np.concatenate(labels)
            ).items():
                gradient += 2e-5 * self.weights[name]
                if name == "embed":
                    gradient[-WORD_BUCKETS:] += (
                        1e-3 * self.weights[name][-WORD_BUCKETS:]
                    )
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (
                    gradient * gradient - second_moments[name]
                )
                self.weights[name] -= (
                    learning_rate
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-4)
                )

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """Return each page's main text: the blocks with a predicted probability of at least 0.5, one per line."""
        blocks_by_page = [extract_text_blocks(page or "") for page in pages]
        blocks = [block for page in blocks_by_page for block in page]
        lengths = np.array([len(page) for page in blocks_by_page])
        if not blocks:
            return [""] * len(pages)
        batch_starts = range(0, len(blocks), MAX_BLOCKS_PER_BATCH)
        embeddings = np.concatenate(
            [
                self.embed(featurize_blocks(blocks[i : i + MAX_BLOCKS_PER_BATCH]))
                for i in batch_starts
            ]
        )
        is_main = (self.read(embeddings, lengths, {})[0] >= 0.5).tolist()
        return [
            "\n".join(
                block.text
                for block, keep in zip(blocks[start:stop], is_main[start:stop])
                if keep
            )
            for start, stop in pairwise([0, *np.cumsum(lengths)])
        ]


def generate_synthetic_page(words: list[str], rng: random.Random) -> str:
    """Generate a training page from spans of `words` in a random layout, prefixing article blocks with `ARTICLE_MARKER`.

    Regions are identified by semantic tags, by class names, or not at all. In the last case only
    the order and structure of the blocks distinguish them, which is what the recurrent layers are for.
    """
    markup_weights = rng.choice([(8, 2, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1)])
    is_table = rng.random() < 0.12

    def sample_text(min_words: int, max_words: int) -> str:
        start = rng.randrange(len(words))
        count = round(min_words * (max_words / min_words) ** rng.random())
        return html.escape(
            " ".join(words[(start + i) % len(words)] for i in range(count))
        )

    def sample_region_text(region_name: str, min_words: int, max_words: int) -> str:
        phrase = rng.choice(PAGE_REGIONS[region_name].phrases.split("|"))
        return rng.choice(
            [
                sample_text(min_words, max_words),
                sample_text(min_words, max_words) + ".",
                f"{phrase} {sample_text(min_words, max_words)}",
                phrase,
            ]
        )

    def wrap(tag_choices: str, content: str) -> str:
        for tag in reversed(rng.choice(tag_choices.split("|")).split()):
            content = (
                f"{content}<br><br>" if tag == "br" else f"<{tag}>{content}</{tag}>"
            )
        return content

    def maybe(probability: float, markup: str) -> str:
        return markup if rng.random() < probability else ""

    def wrap_region(region_name: str, content: str) -> str:
        tag = PAGE_REGIONS[region_name].tag
        name = rng.choice(PAGE_REGIONS[region_name].names.split())
        id_attribute = (
            f' id="{name}"' if region_name == "comments" or rng.random() < 0.3 else ""
        )
        plain_tag = "td" if is_table else "div"
        attribute = rng.choice(["class", "class", "class", "id"])
        named_div = f'<div {attribute}="{name}">{content}</div>'
        variants = [
            f"<{tag}{id_attribute}>{content}</{tag}>",
            named_div,
            wrap(plain_tag, content),
        ]
        return rng.choices(variants, markup_weights)[0]

    def make_links(region_name: str, max_words: int) -> str:
        items = [
            f"<a>{sample_region_text(region_name, 1, max_words)}</a>"
            for _ in range(rng.randint(2, 6))
        ]
        inline_links = rng.choice([" ", " | ", "<br>"]).join(items)
        return rng.choice(
            [wrap("ul", "<li>".join(["", *items])), wrap("|p", inline_links)]
        )

    def make_boilerplate(region_name: str) -> str:
        heading = wrap("h2|h3|h4|div", sample_region_text(region_name, 1, 4))
        sentence = wrap("|p|p|div|span", sample_region_text(region_name, 4, 45))
        if region_name in ("menu", "sharing"):
            return wrap_region(region_name, make_links(region_name, 2))
        if region_name == "header":
            site_name = wrap("h1|h2|div|p", wrap("|a", sample_text(1, 3)))
            return wrap_region(
                region_name,
                site_name + maybe(0.4, sentence) + maybe(0.6, make_boilerplate("menu")),
            )
        if region_name == "sidebar":
            teasers = "".join(
                maybe(0.6, f"<h4><a>{sample_text(3, 9)}</a></h4>")
                + f"<p>{sample_text(8, 70)}.</p>"
                for _ in range(2)
            )
            return wrap_region(
                region_name,
                maybe(0.7, heading)
                + rng.choice(
                    [
                        make_links(region_name, 9),
                        teasers,
                        sentence + make_links(region_name, 9),
                    ]
                ),
            )
        if region_name == "comments":
            has_author = rng.random() < 0.8
            use_plain_tags = rng.random() < 0.5
            author_tag, body_tag, item_tag = map(
                rng.choice,
                (["p", "div", "h4", "b"], ["p", "p", "div"], ["div", "li", "article"]),
            )
            replies = [
                wrap(author_tag, sample_region_text(region_name, 1, 3)) * has_author
                + wrap(body_tag, sample_text(4, 110) + ".")
                for _ in range(rng.randint(1, 6))
            ]
            replies_html = "".join(
                (
                    wrap(item_tag, reply)
                    if use_plain_tags
                    else wrap_region(region_name, reply)
                )
                for reply in replies
            )
            return wrap_region(
                region_name,
                maybe(0.7, heading)
                + wrap("ol|ul" if item_tag == "li" else "", replies_html),
            )
        if rng.random() < 0.3:
            return wrap_region(region_name, sample_region_text(region_name, 4, 45))
        trailing_links = (
            make_links(region_name, 2)
            if region_name == "footer"
            else wrap("a|button", sample_region_text(region_name, 1, 2))
        )
        return wrap_region(
            region_name, maybe(0.2, heading) + sentence + maybe(0.5, trailing_links)
        )

    def make_line() -> str:
        return wrap(
            paragraph_tags,
            wrap("||||b", ARTICLE_MARKER + sample_text(1, 12) + maybe(0.7, ".")),
        )

    def make_section() -> str:
        tag = rng.choice(["section", "section", "div"])
        topic_id = f' id="{rng.choice(TOPIC_NAMES)}"'
        heading = maybe(
            0.7, f"<h2{maybe(0.2, topic_id)}>{ARTICLE_MARKER}{sample_text(1, 6)}</h2>"
        )
        paragraphs = "".join(
            f"<p>{ARTICLE_MARKER}{sample_text(6, 160)}."
            for _ in range(rng.randint(1, 3))
        )
        return f"<{tag}{maybe(0.7, topic_id)}>{heading}{paragraphs}</{tag}>"

    def make_passage() -> str:
        emphasis = maybe(
            0.3, f" {wrap('a|em', sample_text(1, 4))} {sample_text(1, 30)}"
        )
        builders = {
            "paragraph": lambda: wrap(
                paragraph_tags,
                wrap("||||b", ARTICLE_MARKER + sample_text(12, 160) + emphasis + "."),
            ),
            "line": make_line,
            "heading": lambda: wrap("h2|h2|h3|h4", ARTICLE_MARKER + sample_text(1, 9)),
            "list": lambda: wrap(
                "ul|ol",
                "".join(f"<li>{ARTICLE_MARKER}{sample_text(2, 40)}" for _ in range(3)),
            ),
            "quote": lambda: wrap(
                "blockquote|blockquote|pre",
                wrap("|p", ARTICLE_MARKER + sample_text(5, 80)),
            ),
            "table": lambda: wrap(
                "table",
                f"<tr><th>{ARTICLE_MARKER}{sample_text(1, 3)}<td>{ARTICLE_MARKER}{sample_text(1, 12)}"
                * 2,
            ),
            "figure": lambda: wrap(
                "figure", wrap("figcaption", ARTICLE_MARKER + sample_text(3, 20))
            ),
            "section": make_section,
            "verse": lambda: "".join(make_line() for _ in range(rng.randint(4, 24))),
            "link": lambda: wrap(
                paragraph_tags, wrap("a", ARTICLE_MARKER + sample_text(6, 40) + ".")
            ),
            "insert": lambda: make_boilerplate(
                rng.choice(["advert", "advert", "sidebar", "form", "sharing", "notice"])
            ),
        }
        return rng.choices(
            list(builders.values()), [24, 6, 3, 1.5, 1.5, 0.7, 0.7, 3, 0.5, 1.5, 4]
        )[0]()

    def sample_regions(*region_probs: tuple[str, float]) -> str:
        return "".join(
            make_boilerplate(region_name)
            for region_name, probability in region_probs
            if rng.random() < probability
        )

    headline = sample_text(1, 12)
    paragraph_tags = rng.choices(["p", "div", "div p", "br"], [14, 3, 2, 1])[0]
    body = "".join(make_passage() for _ in range(round(14 ** rng.random())))
    article = maybe(
        0.9, wrap("|||header|div", wrap("h1|h1|h1|h1|h2", ARTICLE_MARKER + headline))
    )
    article += rng.choice(
        [body, body, f"<div>{body}</div>", f'<div class="content">{body}</div>']
    )
    if rng.random() < 0.05:
        short_article = wrap("article p", ARTICLE_MARKER + sample_text(1, 12))
        return rng.choice(
            [
                article,
                body,
                f"<article>{body}</article>",
                short_article,
                ARTICLE_MARKER + sample_text(1, 160),
            ]
        )
    if rng.random() < 0.93:
        article = wrap_region(
            "article",
            article
            + sample_regions(("sharing", 0.2), ("footer", 0.05), ("comments", 0.1)),
        )
    main_column = wrap(
        "||main|div",
        sample_regions(("menu", 0.2))
        + article
        + sample_regions(("sidebar", 0.2), ("comments", 0.5)),
    )
    columns = [
        sample_regions(("sidebar", 0.25)),
        main_column,
        sample_regions(("sidebar", 0.5), ("advert", 0.2), ("form", 0.2)),
    ]
    top = sample_regions(
        ("notice", 0.3), ("header", 0.7), ("menu", 0.6), ("form", 0.1), ("advert", 0.4)
    )
    middle = "".join(columns)
    bottom = sample_regions(("footer", 0.9), ("notice", 0.15))
    if is_table:
        rows = (top, "".join(wrap("td", column) for column in columns), bottom)
        return f"<title>{headline}</title>" + wrap(
            "body table", "".join(wrap("tr", row) for row in rows)
        )
    middle = rng.choice(
        [middle, middle, f"<div>{middle}</div>", f'<div id="main">{middle}</div>']
    )
    return maybe(0.8, f"<title>{headline}</title>") + wrap(
        "body|body|body div|", top + middle + bottom
    )


def fit_labeller(
    pages_df: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 200_000,
    n_synthetic_pages: int = 3000,
    steps: int = 1200,
) -> BlockLabeller:
    """Train a labeller on up to `max_pages` pages of at most `max_page_bytes` each, sampled by a hash of `html`.

    Sampled pages with an `article` element are labelled from their markup. Words from all sampled pages are used
    to generate `n_synthetic_pages` pages with known labels. If the sample has no words, boilerplate phrases are used.
    """
    # Downsample before the limit so that each partition does not send its own `max_pages` rows.
    is_sampled = F.xxhash64("html") % max(1, pages_df.count() // (2 * max_pages)) == 0
    sample_df = (
        pages_df.select("html")
        .filter((F.octet_length("html") <= max_page_bytes) & is_sampled)
        .distinct()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    sampled_pages = [extract_text_blocks(row.html) for row in sample_df.collect()]
    labelled_pages = [
        (blocks, [is_marked_as_article(block.path) for block in blocks])
        for blocks in sampled_pages
    ]
    labelled_pages = [
        (blocks, labels) for blocks, labels in labelled_pages if any(labels)
    ] * SAMPLED_PAGE_WEIGHT

    words = [
        word
        for blocks in sampled_pages
        for block in blocks
        for word in block.text.replace(ARTICLE_MARKER, "").split()
    ]
    words = words or re.findall(
        r"\w+", " ".join(region.phrases for region in PAGE_REGIONS.values())
    )
    rng = random.Random(0)
    for _ in range(n_synthetic_pages):
        blocks = extract_text_blocks(generate_synthetic_page(words, rng))
        labelled_pages.append(
            (blocks, [block.text.startswith(ARTICLE_MARKER) for block in blocks])
        )

    labeller = BlockLabeller()
    labeller.fit(labelled_pages, steps)
    return labeller


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add or replace the `text` column with the main text blocks of `html`, in document order, one per line.

    Null or empty pages, and pages with no main text, yield an empty string. Long pages are not truncated.
    A single `<br>` is whitespace, and two in a row end a block. Each row's result is independent of other rows.
    All rows, including duplicates, and all other columns are preserved. Empty input yields empty output.
    """

    @F.arrow_udf("string")
    def main_text(markup: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"html": markup})], "html")
        texts = [
            text
            for batch in batches
            for text in labeller.main_texts(batch["html"].to_pylist())
        ]
        return pa.array(texts, pa.string())

    return pages_df.withColumn("text", main_text(F.make_valid_utf8("html")))


def page_texts(
    spark: SparkSession, source_dir: str, labeller_dir: str | None = None
) -> DataFrame:
    """Return the main text of each page and its length in code points.

    If `labeller_dir` is set, the first run fits the labeller and saves it there, and later runs load it.
    """
    pages_df = spark.read.parquet(f"{source_dir}/pages.parquet")
    if labeller_dir and (model_folders := list_current_folders(spark, labeller_dir)):
        labeller = BlockLabeller.from_bytes(
            spark.read.parquet(*model_folders).first().weights
        )
    else:
        labeller = fit_labeller(pages_df)
        if labeller_dir:
            weights_df = spark.range(0, 1, 1, 1).select(
                F.lit(labeller.to_bytes()).alias("weights")
            )
            weights_df.write.parquet(next_write_folder(spark, labeller_dir))
    extracted_df = extract_main_text(pages_df, labeller)
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
