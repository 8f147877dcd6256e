"""Finding secrets in texts with fixed patterns and a conditional random field.

Three patterns catch assignments such as ``token = ...``, cloud access keys and
long hexadecimal strings. Secrets of other shapes are tagged by a linear-chain
conditional random field: every token near a suspicious run of characters, or
near a value that follows a credential word such as ``pwd``, gets the tag begin,
inside or outside from its shape, its neighbours and the text it stands in, and
the best sequence of tags is decoded by Viterbi. Tokens that are part of neither
are always outside, so most of a text needs no decoding. Secrets of a fixed form
need no model: private-key blocks, signed tokens and passwords in connection
addresses.

The model is trained when a scan starts, on lines made up by
:func:`training_lines`; no real credential is involved.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.batches import map_texts, ship_by_value
from crawlframe.tables import read_table

ship_by_value(__name__)

KINDS = ("assign", "access", "hex", "model", "form")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
# Secrets of a fixed form: a private key, a signed token, and the password in ``scheme://user:password@host``.
FORMS = {"PRIVATE KEY": re.compile(r"(?P<secret>-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?!-----).)*(?:-----END [A-Z ]*PRIVATE KEY-----)?)", re.DOTALL),
         "eyJ": re.compile(r"(?<![\w-])(?P<secret>eyJ[\w-]+\.[\w-]+\.[\w-]*)", re.ASCII),
         "://": re.compile(r"""://[^\s/:@"']*:(?P<secret>[^\s/@"']+)@""")}
# A run that may hold a secret of another shape: long, with a digit and a letter.
SUSPICIOUS = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
# Words that announce a credential, by what usually follows them; on their own, after a mark or in camel case.
CREDENTIAL_WORDS = {"pass": ("pass", "pwd", "passwd", "password", "passphrase", "passcode", "secret"),
                    "key": ("key", "auth", "authorization", "credential", "credentials"), "bearer": ("bearer",)}
KIND_OF_WORD = {word: kind for kind, words in CREDENTIAL_WORDS.items() for word in words}
CREDENTIAL = (f"(?:(?<![A-Za-z])(?i:{'|'.join(KIND_OF_WORD)})|(?<=[a-z])(?:{'|'.join(map(str.capitalize, KIND_OF_WORD))}))"
              "(?![A-Za-z0-9])")
CREDENTIAL_WORD = re.compile(CREDENTIAL)
# The value after a credential word: quoted, or up to white space, a comma, bracket or quote, without closing punctuation.
VALUE = re.compile(CREDENTIAL + r"""["']?(?:[^\S\n]*(?::=|=>|[:=])[^\S\n]*|[^\S\n]+)"""
                   r"""(?=(?P<quote>["'])(?P<quoted>[^\n]+?)(?P=quote)|["']?(?P<bare>[^\s,;()\[\]{}<>"']*[^\s,;()\[\]{}<>"'.:]))""")
LINKS = frozenset(":=>\"'")
TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
BEGIN, INSIDE, OUTSIDE = 0, 1, 2
CONTEXT = 48
FEATURES = 2**12


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every match of the fixed patterns."""
    lowered = text.lower()
    found = []
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]


def shape(token: str) -> str:
    """Kinds of characters in a token and its rough length."""
    kinds = "".join(mark for mark, found in (
        ("a", re.search("[a-z]", token)), ("A", re.search("[A-Z]", token)), ("0", re.search("[0-9]", token))) if found)
    changes = len(re.findall("[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]", token))
    return f"{kinds or token}{min(len(token), 40) // 4}:{min(changes, 6)}"


def leads_of(tokens: list[str]) -> list[str]:
    """For each token the kind of credential word right before it, with ``=`` if marks link the two, and whether a quote opens."""
    leads, lead = [], ""
    for token in tokens:
        leads.append(lead)
        word = CREDENTIAL_WORD.search(token)
        if word:
            lead = KIND_OF_WORD[word[0].lower()]
        elif token not in LINKS:
            lead = ""
        elif lead and token in ":=":
            lead = lead.rstrip("=") + "="
        elif lead.endswith("=") and token in "\"'":
            lead += "quoted"
    return leads


def token_features(tokens: list[str], of_text: str) -> np.ndarray:
    """Hashed features of each token: own shape, neighbouring words and shapes, and the kind of text."""
    shapes = ["^", "^", *map(shape, tokens), "$"]
    words = ["^", "^", *(t.lower() if len(t) < 12 else "~" for t in tokens), "$"]
    leads = ["", "", *leads_of(tokens)]
    rows = [(f"g{leads[i]}", f"g{leads[i]}s{shapes[i]}", f"g{leads[i]}w{words[i]}", f"s{shapes[i]}", f"p{shapes[i - 1]}", f"n{shapes[i + 1]}", f"w{words[i]}", f"q{words[i - 1]}",
             f"r{words[i - 2]}", f"x{words[i + 1]}", f"q{words[i - 1]}s{shapes[i]}", f"{of_text}s{shapes[i]}")
            for i in range(2, len(tokens) + 2)]
    return np.array([[_hashed(f) for f in row] for row in rows], dtype=np.int64)


@lru_cache(1 << 16)
def _hashed(feature: str) -> int:
    value = 2166136261
    for byte in feature.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % FEATURES


def kind_of_text(text: str) -> str:
    """Whether a text reads like code or configuration rather than prose."""
    marks = sum(map(text.count, "={};"))
    return "code" if marks * 50 > len(text) else "prose"


def training_lines(count: int = 1500, seed: int = 7) -> list[tuple[str, int, int]]:
    """Made-up lines with the span of the made-up secret in each, or an empty span."""
    rng = np.random.default_rng(seed)
    alphabets = {"mixed": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
                 "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "lower": "abcdefghijklmnopqrstuvwxyz0123456789",
                 "hex": "0123456789abcdef", "digits": "0123456789",
                 "cased": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "letters": "abcdefghijklmnopqrstuvwxyz"}

    def run(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabets[alphabet]), rng.integers(low, high)))

    def pick(*options: str) -> str:
        return str(rng.choice(options))

    def words(most: int) -> str:
        return " ".join(run("letters", 2, 11) for _ in range(rng.integers(0, most)))

    lines = []
    for i in range(count):
        before, after = words(5), words(5)
        if i % 2:
            lead = pick("key", "auth", "bearer", "credential", "client key", "pass", "pwd", "access key", "private key")
            link = pick(" = ", ": ", "=", " ", ' = "')
            secret = pick(pick("sk", "ghp", "xoxb", "pk", "glpat") + pick("-", "_") + run("mixed", 20, 44),
                          run("mixed", 20, 48), run("upper", 20, 36), run("mixed", 12, 24) + "/" + run("mixed", 12, 24))
            start = len(f"{before} {lead}{link}")
            lines.append((f"{before} {lead}{link}{secret} {after}", start, start + len(secret)))
        else:
            plain = pick("commit " + run("hex", 12, 20), "version " + run("digits", 1, 3) + "-build" + run("digits", 4, 9),
                         "order " + run("upper", 2, 4) + "-" + run("digits", 8, 14), "file " + run("letters", 6, 14) + "_2024_01",
                         "https://" + run("letters", 5, 12) + "/" + run("letters", 5, 12) + "/" + run("digits", 3, 9),
                         "chapter-" + run("digits", 1, 3) + "-" + run("letters", 5, 12), run("letters", 12, 24) + run("digits", 1, 3),
                         "id " + "-".join([run("hex", 8, 9), run("hex", 4, 5), run("hex", 4, 5), run("hex", 12, 13)]))
            lines.append((f"{before} {plain} {after}", 0, 0))

    def chosen() -> str:
        """A password as people choose them."""
        word = run("letters", 3, 9)
        return pick(run("letters", 6, 13), run("letters", 8, 30), word + run("digits", 1, 5), word.capitalize() + run("digits", 1, 5),
                    run("mixed", 6, 20), run("digits", 4, 11), word + run("digits", 1, 4) + pick(*"&!@#$%^*?-_.+") + run("letters", 2, 8),
                    word + pick(*"&!@#$%^*?-_.+") + run("mixed", 1, 8), run("mixed", 2, 10) + pick(*"&!@#$%^*?-_.+") + run("digits", 1, 4),
                    run("letters", 1, 3).upper() + run("digits", 1, 2) + word + run("digits", 1, 3) + run("letters", 1, 5))

    def machine_made() -> str:
        return pick(run("letters", 16, 36), run("cased", 14, 40), run("mixed", 10, 40),
                    run("mixed", 5, 12) + pick(*"&!@#$%^*?~.") + run("mixed", 5, 12))

    for i in range(count):
        before, after = words(4), words(4)
        kind = pick(*CREDENTIAL_WORDS)
        lead, link = pick(*CREDENTIAL_WORDS[kind]), pick(" = ", ": ", "=", ' = "', '": "')
        lead = pick(lead, lead, lead.capitalize(), lead.upper())
        if i % 2:
            value = chosen() if kind == "pass" else machine_made()
            if kind == "bearer" or i % 8 == 1:
                link, value = " ", machine_made()
            start = len(f"{before} {lead}{link}")
            close = '"' if link.endswith('"') else ""
            if close and kind == "pass" and i % 3:
                value = " ".join(run("letters", 3, 9) for _ in range(4))
            lines.append((f"{before} {lead}{link}{value}{close} {after}", start, start + len(value)))
        else:
            word = run("letters", 1, 16)
            value = pick(word, word, word.capitalize(), run("digits", 1, 12), f"{word}.{run('letters', 2, 9)}",
                         f"{word}({run('letters', 0, 6)})")
            if i % 4 == 0:
                link = " "
            elif kind == "pass":
                value = pick("true", "false", "none", "None", "null", "yes", "no", "required", "optional", "string", "str", "hidden",
                             "***", "$" + word.upper(), "{" + word + "}", "<" + word + ">", f"{word}({run('letters', 0, 6)})",
                             run("letters", 1, 5), run("digits", 1, 3))
            lines.append((f"{before} {lead}{link}{value} {after}", 0, 0))

    # Records in compact JSON, where numbers and words after a credential word are ordinary members.
    for i in range(count // 5):
        lead, word = pick("key", "key", "auth", "pass"), run("letters", 3, 9)
        opening = f'{{"{word}":"{run("letters", 3, 8)}{run("digits", 1, 6)}","{lead}":'
        ending = f',"{run("letters", 3, 8)}":"{word}{run("digits", 1, 6)}"}}'
        if i % 3:
            lines.append((opening + (run("digits", 1, 4 if lead == "pass" else 12) if i % 2 else f'"{run("letters", 2, 6)}"') + ending, 0, 0))
        else:
            value = chosen() if lead == "pass" else machine_made()
            lines.append((f'{opening}"{value}"{ending}', len(opening) + 1, len(opening) + 1 + len(value)))
    return lines


def tagged(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Token spans of a line, and their tags for a secret between ``start`` and ``end``."""
    spans = [m.span() for m in TOKEN.finditer(text)]
    return spans, [OUTSIDE if not (a >= start and b <= end) else BEGIN if a == start else INSIDE for a, b in spans]


def train_field(steps: int = 80, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights of the field: features by tag, and tag by next tag.

    Forward and backward sums run over all training lines side by side.
    """
    found, gold = [], []
    for line, start, end in training_lines():
        spans, tags = tagged(line, start, end)
        found.append(token_features([line[a:b] for a, b in spans], kind_of_text(line)))
        gold.append(tags)
    sizes = np.array([len(t) for t in gold])
    n, width, per = len(gold), int(sizes.max()), found[0].shape[1]
    real = np.arange(width) < sizes[:, None]
    feats, tags = np.zeros((n, width, per), dtype=np.int64), np.full((n, width), OUTSIDE)
    feats[real], tags[real] = np.concatenate(found), np.concatenate([np.array(t) for t in gold])
    truth, both = np.eye(3)[tags], real[:, 1:] & real[:, :-1]
    seen_next = np.einsum("nti,ntj,nt->ij", truth[:, :-1], truth[:, 1:], both)
    flat = feats[real]

    def by_feature(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(flat.ravel(), np.repeat(values[real][:, k], per), FEATURES) for k in range(3)], axis=1)

    weights, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    wanted, speed, speed_moves = by_feature(truth), np.full((FEATURES, 3), 1e-6), np.full((3, 3), 1e-6)
    for _ in range(steps):
        score = weights[feats].sum(axis=2)
        ahead, back = np.zeros((n, width, 3)), np.zeros((n, width, 3))
        ahead[:, 0] = score[:, 0]
        for t in range(1, width):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        expected = np.exp(np.minimum(ahead + back - total, 0))
        pairs = np.exp(np.minimum(ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :] - total[..., None], 0))
        slope = (wanted - by_feature(expected)) / n - 1e-4 * weights
        slope_moves = (seen_next - np.einsum("ntij,nt->ij", pairs, both)) / n
        speed, speed_moves = speed + slope**2, speed_moves + slope_moves**2
        weights += rate * slope / np.sqrt(speed)
        moves += rate * slope_moves / np.sqrt(speed_moves)
    return weights, moves


def best_tags(score: np.ndarray, moves: np.ndarray, free: np.ndarray) -> list[int]:
    """Viterbi: the best tags of one sequence in which tokens that are not ``free`` stay outside."""
    score = np.where(free[:, None] | (np.arange(3) == OUTSIDE), score, -1e9)
    best, came = score[0] + np.array([0, -1e9, 0]), []
    for row in score[1:]:
        options = best[:, None] + moves
        options[OUTSIDE, INSIDE] = -1e9
        came.append(options.argmax(axis=0))
        best = options.max(axis=0) + row
    tags = [int(best.argmax())]
    for step in reversed(came):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def credential_values(text: str) -> list[tuple[int, int]]:
    """Start and end of each value that follows a credential word, whatever its length and characters."""
    lowered = text.lower()
    if not any(word in lowered for word in ("pass", "pwd", "secret", "key", "auth", "credential", "bearer")):
        return []
    return [m.span("quoted" if m["quoted"] else "bare") for m in VALUE.finditer(text)]


class Cover:
    """Which stretches of a text a set of spans covers or touches."""

    def __init__(self, spans: list[tuple[int, int]]) -> None:
        spans = sorted(spans)
        self.starts, self.ends = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))

    def holds(self, start: int, end: int) -> bool:
        before = bisect_right(self.starts, start)
        return before > 0 and self.ends[before - 1] >= end

    def touches(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def stretches(text: str, places: list[tuple[int, int, bool]]) -> list[tuple[int, int, list[tuple[int, int, bool]]]]:
    """Places with their surroundings on the same line; those whose surroundings overlap share a stretch."""
    out = []
    for start, end, whole in sorted(places):
        low, high = max(0, start - CONTEXT), end + CONTEXT
        low = max(low, text.rfind("\n", low, start) + 1)
        stop = text.find("\n", end, high)
        high = min(len(text), high if stop < 0 else stop)
        if out and low < out[-1][1]:
            out[-1][2].append((start, end, whole))
            out[-1] = (out[-1][0], max(high, out[-1][1]), out[-1][2])
        else:
            out.append((low, high, [(start, end, whole)]))
    return out


def find_secrets(text: str | None, weights: np.ndarray, moves: np.ndarray) -> list[tuple[int, int, int]]:
    """All secrets of a text as ``(start, kind number, end)``, in order; pattern matches come first on ties.

    Spans of the random field are added for suspicious runs that touch no other
    match, and for values after credential words that no match covers whole. Such
    a value is a secret as a whole or not at all. Every stretch of text is decoded
    once, so the time grows with the length of the text.
    """
    if not text:
        return []
    spans = base_spans(text)
    spans += [(m.start("secret"), 4, m.end("secret")) for sign, form in FORMS.items() if sign in text for m in form.finditer(text)]
    matched = Cover([(a, b) for a, _, b in spans])
    values = [value for value in credential_values(text) if not matched.holds(*value)]
    taken = Cover([(a, b) for a, _, b in spans] + values)
    runs = [m.span() for m in SUSPICIOUS.finditer(text) if not taken.touches(*m.span())]
    places = [(*value, True) for value in values] + [(*run, False) for run in runs]
    about = kind_of_text(text) if places else ""
    for low, high, inside in stretches(text, places):
        tokens = [(m.start() + low, m.end() + low) for m in TOKEN.finditer(text[low:high])]
        at = [(bisect_left(tokens, (start,)), bisect_left(tokens, (end,)), start, end, whole) for start, end, whole in inside]
        free = np.zeros(len(tokens), dtype=bool)
        for first, last, *_ in at:
            free[first:last] = True
        score = weights[token_features([text[a:b] for a, b in tokens], about)].sum(axis=1)
        tags = best_tags(score, moves, free)
        for first, last, start, end, whole in at:
            found = [i for i in range(first, last) if tags[i] != OUTSIDE]
            if found:
                spans.append((start, 3, end) if whole else (tokens[found[0]][0], 3, tokens[found[-1]][1]))
    return sorted(spans)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text.

    Returns the id, the number of matches of each pattern (``n_assign``,
    ``n_access``, ``n_hex``), ``base_spans`` and ``spans``: ``kind:start:end``
    in code points, end exclusive, comma-joined in order of start, without and
    with the spans of the random field. Null and empty texts have none.
    """
    field = docs.sparkSession.sparkContext.broadcast(train_field())

    def make():
        def apply(texts):
            found = [find_secrets(text, *field.value) for text in texts]
            base = [[span for span in spans if span[1] < 3] for spans in found]
            counts = [[sum(span[1] == kind for span in spans) for spans in base] for kind in range(3)]
            return *counts, list(map(joined, base)), list(map(joined, found))
        return apply

    return map_texts(docs, "n_assign long, n_access long, n_hex long, base_spans string, spans string", make, id_col, text_col)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced; ``n_chars``, where present, counts the new text."""
    field = docs.sparkSession.sparkContext.broadcast(train_field())

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(text):
            parts, at = [], 0
            for start, _, end in find_secrets(text, *field.value):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text
        return texts.map(one, na_action="ignore")

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with a digest of the pattern matches to compare scans by."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")
