"""Personal data by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Looser patterns propose more spans: numbers without a country code,
identity and bank account numbers, spelled-out addresses, names behind a form
of address.  Labelers of three kinds (patterns, word lists, context) vote on
every span or abstain.  Expectation-maximisation estimates from the agreement
of the votes over the whole corpus how reliable each labeler is, and its soft
labels train a logistic classifier that decides on the proposed spans.  Spans
of the fixed patterns always stay.

Votes and span features take few values, so both models are fitted on a table
of counts that stays small however large the corpus is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.secrets import joined_spans
from shopstream.session import stage_table

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
BASE_KINDS = ("email", "ip", "card", "phone")

#: Looser patterns; what they find is kept only when the classifier agrees.
PROPOSED = {
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "identity_number": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "bank_account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", re.ASCII),
    "spelled_email": re.compile(r"\b[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64} ?[(\[]dot[)\]] ?[a-z]{2,10}\b", re.ASCII),
    "person": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? [A-Z][a-z]{1,20}(?: [A-Z][a-z]{1,20})?\b"),
}
KINDS = (*BASE_KINDS, *PROPOSED)

#: Words that speak for or against personal data when they stand shortly before a span.
CONTEXT_FOR = re.compile(r"\b(?:call|phone|tel|mobile|fax|mail|e-mail|email|contact|card|visa|account|iban|ssn|"
                         r"telefon|konto|karte|correo|tarjeta|cuenta|courriel|carte|compte)\b", re.IGNORECASE)
CONTEXT_AGAINST = re.compile(r"\b(?:version|build|release|isbn|issn|doi|order|invoice|ticket|part|serial|figure|table|page)\b",
                             re.IGNORECASE)
#: Common given names and public mail providers.
NAMES = frozenset("james mary john linda robert maria michael anna david laura peter eva hans julia pierre marie "
                  "jean claire carlos ana jose carmen luis elena thomas sarah paul emma".split())
PROVIDERS = frozenset("gmail yahoo outlook hotmail icloud proton gmx web orange aol".split())
VOTERS = 5
SPAN = "array<struct<kind: string, start: int, end: int, pattern: string>>"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def find_fixed(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points of everything the fixed patterns accept."""
    found = [("email", *span) for span in find_emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() > 11 and 12 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def _format_vote(kind: str, span: str) -> str:
    if kind == "bank_account":
        code = span.replace(" ", "")
        return "y" if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else "n"
    if kind == "identity_number":
        return "n" if span[:3] in ("000", "666") or span[0] == "9" or "00" == span[4:6] or span[-4:] == "0000" else "y"
    if kind == "local_phone":
        digits = _digits(span)
        return "y" if digits[0] > "1" and digits[3] > "1" else "n"
    return "-" if kind == "person" else "y"


def votes(text: str, kind: str, start: int, end: int) -> str:
    """One letter per labeler: y for personal data, n against, - for no opinion."""
    span, before = text[start:end], text[max(0, start - 40):start]
    words = set(re.findall("[a-z]+", span.lower()))
    around = text[max(0, start - 1):start] + text[end:end + 1]
    return "".join((
        _format_vote(kind, span),
        "y" if words & (NAMES | PROVIDERS) else "-",
        "y" if CONTEXT_FOR.search(before) else "-",
        "n" if CONTEXT_AGAINST.search(before) else "-",
        "n" if re.search(r"[\w/=#]", around) else "y"))


def find_spans(text: str) -> list[dict]:
    """Fixed and proposed spans with their votes and features, by start and then kind."""
    fixed = find_fixed(text)
    spans = list(fixed)
    taken = sorted((a, b) for _, a, b in fixed)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    for kind, rule in PROPOSED.items():
        spans += [(kind, *m.span()) for m in rule.finditer(text)
                  if reach[bisect_left(starts, m.end())] <= m.start()]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": kind, "start": a, "end": b,
             "pattern": f"{kind} {votes(text, kind, a, b)} {min((b - a) // 8, 4)}"} for kind, a, b in spans]


def voter_reliability(patterns: list[str], counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Every labeler has a chance of saying yes for true and for false spans,
    both estimated from how labelers agree; abstentions carry no weight.
    """
    said = np.array([[{"y": 1.0, "n": 0.0, "-": np.nan}[v] for v in p] for p in patterns]).reshape(-1, VOTERS)
    spoke, yes = ~np.isnan(said), np.nan_to_num(said)
    true = np.where(spoke, np.where(yes > 0, 0.8, 0.2), 0.5).mean(axis=1)
    for _ in range(turns):
        on, off = counts * true, counts * (1 - true)
        say = lambda weight, prior: ((weight @ (yes * spoke) + 8 * prior) / (weight @ spoke + 8)).clip(0.02, 0.98)
        say_true, say_false = say(on, 0.8), say(off, 0.2)
        odds = np.log((on.sum() + 4) / (off.sum() + 4)).clip(-2, 2)
        for_it = np.where(yes > 0, np.log(say_true / say_false), np.log((1 - say_true) / (1 - say_false)))
        true = 1 / (1 + np.exp(-(odds + (for_it * spoke).sum(axis=1))))
    return true


def train_classifier(patterns: list[str], counts: np.ndarray, turns: int = 300) -> dict[str, float]:
    """Logistic regression on span features with the labelers' soft labels: pattern -> probability."""
    if not patterns:
        return {}
    fields = [p.split(" ") for p in patterns]
    labels = voter_reliability([f[1] for f in fields], counts)
    names = [[f"kind={k}", f"length={size}", *(f"{i}{v}" for i, v in enumerate(vote))] for k, vote, size in fields]
    columns = {name: i for i, name in enumerate(sorted({n for row in names for n in row}))}
    features = np.zeros((len(patterns), len(columns)))
    for i, row in enumerate(names):
        features[i, [columns[n] for n in row]] = 1.0
    share, weights = np.sqrt(counts) / np.sqrt(counts).sum(), np.zeros(len(columns))
    for _ in range(turns):
        error = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= 2.0 * (features.T @ (share * error) + 1e-4 * weights)
    return dict(zip(patterns, 1 / (1 + np.exp(-features @ weights))))


def find_personal_data(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Return (doc_id, spans), one row per input row; each span has kind, start and end.

    Texts are read whole and once; null counts as empty.  A proposed span
    stays when the classifier gives it a probability of ``least`` or more.
    """
    @F.pandas_udf(SPAN)
    def candidates(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(find_spans)

    staged = stage_table(documents.select("doc_id", candidates("text").alias("spans")), "personal-spans")
    table = staged.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    chance = train_classifier([r[0] for r in table], np.array([r[1] for r in table], dtype=float))
    accepted = [p for p, c in chance.items() if c >= least and p.split(" ")[0] in PROPOSED]
    return staged.select("doc_id", F.filter(
        "spans", lambda s: s["kind"].isin(*BASE_KINDS) | s["pattern"].isin(*accepted)).alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Return (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans), one row per input row.

    Null texts count as empty and have no spans.
    """
    found = find_personal_data(documents)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
