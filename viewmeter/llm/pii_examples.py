"""Generate weakly labelled training examples for the span model, without manual annotation.

The rules label standard PII formats in corpus snippets. Synthetic mentions are then inserted
between words, including formats that the rules miss and hard negatives that only resemble PII.
"""

import random
import re
from collections.abc import Sequence

from viewmeter.llm.pii_rules import KINDS, Span, luhn_sum, find_rule_spans
from viewmeter.llm.semi_crf import Example

# Placeholders: # is a digit, N a number up to 255, G a number above 255, H up to four hex digits, W
# a word and D a top-level domain. C is a valid Luhn check digit and X an invalid one.
_TEMPLATES = {
    "email": (
        "W@W.D",
        "W.W@W.D",
        "W.##@W#.W.D",
        "W_W#@W-W.D",
        "W @ W.D",
        "W.W @ W.D",
        "W[at]W[dot]D",
        "W [at] W [dot] D",
        "W.W [at] W [dot] D",
        "W(at)W.D",
        "W.W(at)W.D",
        "W (at) W.D",
        "W (at) W (dot) D",
        "W at W dot D",
        "W.W at W dot D",
        "W## at W dot D",
        "W dot W at W dot D",
        "W@W[.]D",
    ),
    "ip": (
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "N.N.N[.]N",
        "N dot N dot N dot N",
        "H:H:H:H:H:H:H:H",
        "2001:H:H:H:H:H:H:H",
        "2001:H::H:H:H",
        "2001:H:H::H",
        "fe80::H:H:H:H",
    ),
    "card": (
        "###############C",
        "##############C",
        "#### #### #### ###C",
        "####-####-####-###C",
        "####.####.####.###C",
        "#### ###### ####C",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "(###) ### ####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "(0##) #### ####",
    ),
    None: (
        "###############X",
        "###############X",
        "##############X",
        "#### #### #### ###X",
        "####-####-####-###X",
        "####.####.####.###X",
        "#### ###### ####X",
        "G.N.N.N",
        "N.N.G.N",
        "N.G.N.G",
        "#.#.##",
        "#.#",
        "v#.##.#",
        "20##-0#-1#",
        "1#.0#.20##",
        "1#/0#/19##",
        "1#:3#",
        "1#:3#:0#",
        "$#,###.##",
        "##%",
        "19##-20##",
        "(19##)",
        "###-####",
        "###-###",
        "+##",
        "+#.##",
        "978-#-###-#####-#",
        "HHHHHHHHHH",
        "@W",
        "W @ ##",
        "W@W",
        "at ## W",
        "W dot W",
        "###.###.###",
        "### ### ###",
        "## ## ## ##",
        "####",
        "######",
        "##########",
        "#",
        "W at W dot W",
        "W at W dot W",
        "#### #### #### #### #### ####",
        "19## 19## 19## 19## 20## 20## 20## 20##",
    ),
}
_TOP_LEVEL_DOMAINS = "com org net edu gov info io co eu uk de fr es nl ch ca".split()
_PREFIXES = ("",) * 8 + ("(", '"', "<", "W: ", "W=")
_SUFFIXES = ("",) * 8 + (".", ",", ";", ")", '"', ">", "!", "?", " 1#/2#")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(rng.choice((10, 256, 256))),
        "G": lambda: rng.randrange(256, 1000),
        "H": lambda: f"{rng.getrandbits(rng.choice((4, 12, 16, 16))):x}",
        "W": lambda: "".join(rng.choices(_LETTERS, k=rng.randint(3, 8))),
        "D": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    text = re.sub("[#NGHWD]", lambda match: str(generators[match[0]]()), template)
    if template.endswith(("C", "X")):
        checksum_error = rng.randint(1, 9) if template.endswith("X") else 0
        return text[:-1] + str(
            (checksum_error - luhn_sum(re.sub("[^0-9]", "", text) + "0")) % 10
        )
    return text


def _generate_example(snippet: str, rng: random.Random) -> Example:
    """Label a snippet and insert one or two synthetic mentions at its start or between words."""
    rule_spans = []
    for span in find_rule_spans(snippet):
        if not rule_spans or span.start >= rule_spans[-1].end:
            rule_spans.append(span)
    word_starts = [
        match.end() for match in re.finditer(r"(?<=[^\W\d]) (?=[^\W\d])", snippet)
    ]
    insert_at = rng.choice([0, *word_starts])
    text = snippet[:insert_at]
    spans = [span for span in rule_spans if span.start < insert_at]
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice([*KINDS, None, None, None])
        text += _fill_template(rng.choice(_PREFIXES), rng)
        mention = _fill_template(rng.choice(_TEMPLATES[kind]), rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(mention)))
        text += mention + _fill_template(rng.choice(_SUFFIXES), rng) + " "
    if rng.random() < 0.2:
        return text.rstrip(), spans
    shift = len(text) - insert_at
    spans += [
        Span(kind, start + shift, end + shift)
        for kind, start, end in rule_spans
        if start >= insert_at
    ]
    return text + snippet[insert_at:], spans


def generate_weak_examples(
    snippets: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate ``num_examples`` labelled texts, using random words if snippets run out."""
    rng = random.Random(seed)
    filler = (
        _fill_template("W W, W W W. W W", rng)
        for _ in range(num_examples - len(snippets))
    )
    contexts = [*sorted(snippets)[:num_examples], *filler]
    rng.shuffle(contexts)
    return [_generate_example(context, rng) for context in contexts]
