"""Secret scan: known credential patterns, and strings too random to be words.

Credentials with a telling form are found by pattern. For the rest, every long run of
letters, digits and joining marks is a candidate. A window slides over it; the counts of
its characters are kept up to date as one enters and one leaves, and give the window's
Shannon entropy without a recount. The bound depends on the window's character class, so
that a name or path before a key doesn't matter: hexadecimal digits and letters of one case
can't be as diverse as base64. In a candidate without any digit, only windows of letters
alone count, since others are mostly words joined by marks. Parts on the allow list (UUIDs,
dates, checksums of public files, placeholders) count as one repeated character, so they
are never random themselves and don't hide a key beside them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, whole_text

#: (kind, pattern, group whose length counts, least length), in the order in which spans are listed.
CREDENTIALS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)

WINDOW = 20
RUN = "A-Za-z0-9+/_="
CANDIDATE = rf"(?<![{RUN}-])[{RUN}-]{{{WINDOW},}}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
#: Bits per character above which a window counts as random; random text reaches 3.4 and 4.0.
HEX_BITS, BASE64_BITS = 3.0, 3.7
#: The same for windows of letters in one case, and of both cases if the candidate has no digit.
#: Random keys of 32 letters stay below in about 1 of 100 cases.
ONE_CASE_BITS, LETTER_BITS = 3.5, 3.8
#: (characters, name of the bound) of each class; the first that has the whole window counts.
CLASSES = (("0123456789abcdefABCDEF", "hex"), (ALPHABET[10:36], "one_case"), (ALPHABET[36:62], "one_case"),
           (ALPHABET[10:62], "letters"), (ALPHABET, "others"))
#: (pattern, length of what it matches).
ALLOWED = (
    (r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])", 36),
    (r"(?<!\d)\d{4}-\d\d-\d\d(?!\d)", 10),
    (r"sha256-[A-Za-z0-9+/]{43}=", 51),
    (r"sha384-[A-Za-z0-9+/]{64}", 71),
    (r"sha512-[A-Za-z0-9+/]{86}==", 95),
    (r"(?i)example", 7),
    (r"(?i)placeholder", 11),
    (r"(?i)changeme", 8),
    (r"(?i)xxxx", 4),
)


def _matches(text: str, kind: str, pattern: str, group: int) -> Column:
    """An array of (kind, at, skipped, found, value): every match, the characters since the
    one before, and the length of the group that counts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    entries = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), value.alias("value")),
        lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("at"), F.length(m["gap"]).alias("skipped"),
                              m["found"].alias("found"), F.length(m["value"]).alias("value")))
    return F.when(F.col(text).rlike(pattern), F.filter(entries, lambda m: m["found"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:string,at:int,skipped:int,found:string,value:int>>"))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def random_part(found: Column, window: int = WINDOW) -> Column:
    """(first, last): characters covered by windows of ``found`` with more entropy per character
    than their class allows, counted from 0, end exclusive; first is null if there are none.

    With n characters in the window and c of each kind, entropy is log2(n) - sum(c log2 c) / n.
    """
    codes = F.transform(F.split(found, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

    digit = found.rlike("[0-9]")
    bounds = {"hex": F.lit(HEX_BITS), "one_case": F.lit(ONE_CASE_BITS),
              "letters": F.when(digit, BASE64_BITS).otherwise(LETTER_BITS),
              "others": F.when(digit, BASE64_BITS).otherwise(math.inf)}

    def slide(state: Column, step: Column) -> Column:
        into, out = step["into"], F.coalesce(step["out"], F.lit(-1))
        old = F.when(out >= 0, F.get(state["counts"], out)).otherwise(F.lit(0))
        new = F.get(state["counts"], into) - F.when(into == out, 1).otherwise(0)
        total = state["total"] - _weight(old) + _weight(old - 1) - _weight(new) + _weight(new + 1)
        outside = [F.when(F.get(F.lit([c not in kind for c in ALPHABET]), into), step["at"]).otherwise(state[f"outside{i}"])
                   for i, (kind, _) in enumerate(CLASSES)]
        bound = F.coalesce(*[F.when(step["at"] - last >= window, state[name]) for last, (_, name) in zip(outside, CLASSES)])
        entropy = F.lit(math.log2(window)) - total / window
        hot = (step["at"] >= window - 1) & (entropy > HEX_BITS) & (entropy > bound)
        return F.struct(
            *[state[name].alias(name) for name in bounds],
            *[last.alias(f"outside{i}") for i, last in enumerate(outside)],
            F.transform(state["counts"], lambda c, i: c + F.when(i == into, 1).otherwise(0) - F.when(i == out, 1).otherwise(0)).alias("counts"),
            total.alias("total"),
            F.coalesce(state["first"], F.when(hot, step["at"] - (window - 1))).alias("first"),
            F.when(hot, step["at"] + 1).otherwise(state["last"]).alias("last"))

    shifted = F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes)
    steps = F.transform(codes, lambda c, i: F.struct(c.alias("into"), F.get(shifted, i).alias("out"), i.alias("at")))
    none = F.lit(None).cast("int")
    start = F.struct(*[bound.alias(name) for name, bound in bounds.items()],
                     *[F.lit(-1).alias(f"outside{i}") for i in range(len(CLASSES))],
                     F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     none.alias("first"), none.alias("last"))
    return F.aggregate(steps, start, slide, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, allowed: tuple[tuple[str, int], ...] = ALLOWED) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of every finding by start, in characters, end exclusive;
    kind ``random`` is a string of high entropy. ``base_sha256`` digests the list without
    those. What ``allowed`` patterns match isn't random. A null or empty text has no
    findings. A row repeated with the same id and text gives one row.
    """
    order = [kind for kind, *_ in CREDENTIALS] + ["random"]
    least = {kind: least for kind, _, _, least in CREDENTIALS} | {"random": WINDOW}
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("text_key", F.xxhash64("text"))
    kinds = [(kind, pattern, group) for kind, pattern, group, _ in CREDENTIALS] + [("random", CANDIDATE, 0)]
    rows = texts.select("doc_id", "text_key", F.explode_outer(F.concat(*[_matches("text", *k) for k in kinds])).alias("m"))
    rows = rows.select("doc_id", "text_key", "m.*").distinct()
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("at")
    rows = rows.withColumn("end", F.sum(F.col("skipped") + F.length("found")).over(so_far).cast("int"))
    rows = rows.withColumn("start", F.col("end") - F.length("found"))
    is_random = F.col("kind") == "random"
    plain = F.col("found")
    for pattern, length in allowed:
        plain = F.regexp_replace(plain, pattern, "=" * length)
    rows = rows.withColumn("plain", F.when(is_random, plain)).withColumn("part", F.when(is_random, random_part(F.col("plain"))))
    keep = F.when(is_random, F.col("part.first").isNotNull()).otherwise(
        F.col("value") >= F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col("kind")])
    span = F.struct(
        F.when(is_random, F.col("start") + F.col("part.first")).otherwise(F.col("start")).alias("start"),
        F.array_position(F.array(*map(F.lit, order)), F.col("kind")).alias("rank"),
        F.when(is_random, F.col("start") + F.col("part.last")).otherwise(F.col("end")).alias("end"), "kind")
    found = rows.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.when(keep, span))).alias("spans"))

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in CREDENTIALS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def run_scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document, to mask or drop them before training."""
    return scan_secrets(read_table(spark, folder, "documents"))
