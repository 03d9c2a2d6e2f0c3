"""Secret scanning with an incremental ledger of text versions.

Every version of a document is known by the SHA-256 of its text.  A ledger
keeps the findings of each (version, rule set) pair that was ever scanned; a
run scans only pairs the ledger lacks, each once however many documents share
the text, appends them, and joins the findings back to all documents.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import join_shared, text_or_empty
from shopstream.session import scratch_path, stage_table

RULES_VERSION = "1"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Further secrets by their fixed form.
EXTRA = {
    "private_key": re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    "web_token": re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}"),
    "bearer": re.compile(r"\b[Bb]earer\x20+[A-Za-z0-9._~+/-]{20,}=*", re.ASCII),
}
KINDS = ("assign", "access", "hex", *EXTRA)
FINDING = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [(kind, *m.span()) for kind, rule in EXTRA.items() for m in rule.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _ledger(spark, path: str) -> DataFrame:
    return spark.read.schema(f"blob string, rules string, findings {FINDING}").parquet(path)


def scan_documents(documents: DataFrame, ledger_path: str, rules: str = RULES_VERSION) -> DataFrame:
    """Return (doc_id, blob, findings), one row per input row, and extend the ledger.

    ``ledger_path`` is a shared folder of findings; an empty or new one scans
    everything.  Null texts count as empty; other columns are ignored.
    """
    spark = documents.sparkSession
    blob = F.sha2(text_or_empty(F.col("text")), 256)
    nothing = spark.createDataFrame([], f"blob string, rules string, findings {FINDING}")
    nothing.write.mode("append").parquet(ledger_path)
    known = _ledger(spark, ledger_path).where(F.col("rules") == rules).select("blob")

    @F.pandas_udf(FINDING)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)])

    unseen = (documents.select(blob.alias("blob"), text_or_empty(F.col("text")).alias("text"))
              .join(known, "blob", "left_anti").dropDuplicates(["blob"]))
    (unseen.select("blob", F.lit(rules).alias("rules"), scan("text").alias("findings"))
     .write.mode("append").parquet(ledger_path))
    scanned = (_ledger(spark, ledger_path).where(F.col("rules") == rules)
               .select("blob", "findings").dropDuplicates(["blob"]))
    versions = stage_table(documents.select("doc_id", blob.alias("blob")), "text-versions")
    return join_shared(versions, scanned, "blob", spread="doc_id").select("doc_id", "blob", "findings")


def secret_report(documents: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Return (doc_id, n_assign, n_access, n_hex, base_sha256, spans), one row per input row.

    Null texts count as empty and have no findings.  Without a ledger the run
    keeps its own under the checkpoint folder.
    """
    path = ledger_path or scratch_path(documents.sparkSession, "secret-ledger")
    found = scan_documents(documents, path)
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("findings")).alias("spans"))


def joined_spans(findings):
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
