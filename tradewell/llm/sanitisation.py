"""Find personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  Other words can reveal the same
person: a nickname that the corpus never uses but in documents with one e-mail
address says as much as the address.  How much a word tells about an entity is
measured by their pointwise mutual information, estimated from all documents; a
word is private in the documents of the entity where that reaches ``DISCLOSED`` of
all there is to know about the entity, its information content.

All work is done by Spark's own functions on columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.workspace import new_location

#: Share of an entity's information content that a word may not disclose.
DISCLOSED = 0.8
#: Documents without any tie between word and entity that are added to those seen, so that few documents prove less than many.
UNTIED = 1

KINDS = ("email", "ip", "card", "phone", "term")
#: What stands in a sanitised text for each kind.
GENERAL = {"email": "[e-mail address]", "ip": "[IP address]", "card": "[card number]", "phone": "[phone number]", "term": "[private]"}
_LOCAL, _NAME = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# A match begins where a run of its characters begins or where the match before it ended, so no run is tried twice.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_NAME}++(?:\.{_NAME}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "term": F.lit(True),
    }[kind]


def _passing(kind: str):
    return lambda span: _valid(kind, span["match"])


def _sum(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def _spans(text: Column, matches: Column, pattern: Column, kind: str, block: int = 256) -> Column:
    """The places of all ``matches`` of ``pattern`` in ``text``, from the lengths of what lies between them."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(gaps, F.transform(matches, F.length), lambda gap, match: gap + F.coalesce(match, F.lit(0)))
    made = F.struct(matches.alias("matches"), gaps.alias("gaps"), steps.alias("steps"))

    def placed(m: Column) -> Column:
        # Sums of whole blocks keep the work in proportion to the matches, however many there are.
        starts = F.sequence(F.lit(0), F.floor(F.size(m["steps"]) / block).cast("int"))
        sums = F.transform(starts, lambda b: _sum(F.slice(m["steps"], b * block + 1, F.lit(block))))
        withs = F.struct(m["matches"].alias("matches"), m["gaps"].alias("gaps"), m["steps"].alias("steps"), sums.alias("sums"))

        def span(w: Column, match: Column, i: Column) -> Column:
            b = F.floor(i / block).cast("int")
            start = _sum(F.slice(w["sums"], 1, b)) + _sum(F.slice(w["steps"], b * block + 1, i % block)) + F.get(w["gaps"], i)
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match"))

        return F.flatten(F.transform(F.array(withs), lambda w: F.transform(w["matches"], lambda match, i: span(w, match, i))))

    return F.flatten(F.transform(F.array(made), placed))


_NONE = "array<struct<kind: string, start: int, end: int, match: string>>"


def personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans`` (kind, start, end, match) to ``documents``: personal data by its form, in code points, end exclusive."""
    found = {f"_{kind}": F.regexp_extract_all(F.col("text"), F.lit(pattern), 0) for kind, pattern in PATTERNS.items()}
    found["_email"] = F.when(F.contains(F.col("text"), F.lit("@")), found["_email"])
    found["_phone"] = F.when(F.contains(F.col("text"), F.lit("+")), found["_phone"])
    rows = documents.withColumns(found)
    places = [
        F.when(F.size(f"_{kind}") > 0, F.filter(
            _spans(F.col("text"), F.col(f"_{kind}"), F.lit(pattern), kind), _passing(kind)))
        for kind, pattern in PATTERNS.items()
    ]
    return rows.withColumn("spans", ordered(F.concat(*(F.coalesce(p, F.array().cast(_NONE)) for p in places)))).drop(*found)


def ordered(spans: Column) -> Column:
    """Spans by start, then by kind as listed."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) >= 3))


def disclosing_terms(found: DataFrame, share: float = DISCLOSED) -> DataFrame:
    """``row`` and ``terms``: the words of each document that disclose an entity in it.

    ``found`` has ``row``, ``text`` and ``spans`` of every document.  Every entity is
    judged, also one that a single document names.
    """
    rows = F.lit(found.count())
    named = found.where(F.size("spans") > 0)
    terms = found.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    entities = named.select("row", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["match"])))).alias("entity"))
    counts = entities.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") < rows)
    # Entities that only one document names share all their counts, so one of them stands for all in the document.
    key = F.when(F.col("with_entity") > 1, F.xxhash64("entity")).otherwise(F.col("row")).alias("entity")
    entities = entities.join(counts, "entity").select("row", key, "with_entity").distinct()
    usual = F.col("with_entity") / rows

    def discloses(together: Column) -> Column:
        given_term = (together + UNTIED * usual) / (F.col("with_term") + UNTIED)
        return F.log(given_term / usual) >= -share * F.log(usual)

    # No pair stands together more often than its rarer half, which rules most pairs out before they are counted.
    pairs = named.select("row", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term").join(entities, "row").where(
        discloses(F.least("with_entity", "with_term")))
    tied = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("together")).where(
        discloses(F.col("together")))
    return pairs.join(tied.select("entity", "term"), ["entity", "term"], "left_semi").groupBy("row").agg(
        F.collect_set("term").alias("terms"))


def _replaced(text: Column, spans: Column, general: Callable[[Column, Column], Column]) -> Column:
    """The text with ``general(span, start)`` for the part of each span that the spans before it leave, from ``start`` on."""
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        return F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, start - done["at"]), general(span, start)).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"))

    end = F.aggregate(spans, begin, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, end).otherwise(text)


def generalised(text: Column, spans: Column) -> Column:
    """The text with each of its ``spans``, sorted by start, replaced by a general term for its kind.

    Of spans that overlap, the first one names the kind.
    """
    names = F.create_map(*(F.lit(x) for pair in GENERAL.items() for x in pair))
    return _replaced(text, spans, lambda span, start: F.when(start == span["start"], names[span["kind"]]).otherwise(""))


def sanitised(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` and the sanitised ``text`` of every row of ``documents`` (doc_id, text, ...).

    The spans are personal data and disclosing words.  A null or empty text has none.
    Rows that repeat an id are judged by their own text.  What is found by form is
    written once to the shared folder.
    """
    spark, path = documents.sparkSession, new_location(documents.sparkSession, "personal-data")
    personal_data(documents.select("doc_id", "text")).withColumn("row", F.xxhash64("doc_id", "text")).write.parquet(path)
    found = spark.read.parquet(path)
    word = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    # Blanks in place of what is marked already keep every other word in its place.
    rest = _replaced(F.col("text"), F.col("spans"), lambda span, start: F.repeat(F.lit(" "), span["end"] - start))
    named = found.where(F.size("spans") > 0).join(disclosing_terms(found), "row", "left")
    named = named.withColumns({"word": word, "rest": F.when(F.col("terms").isNotNull(), rest)})
    named = named.withColumn("matches", F.regexp_extract_all("rest", F.col("word"), F.lit(0)))
    more = _spans(F.col("rest"), F.col("matches"), F.col("word"), "term")
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(ordered(F.concat("spans", more)))
    named = named.select("doc_id", spans.alias("spans"), "text")
    every = found.where(F.size("spans") == 0).select("doc_id", "spans", "text").unionByName(named)
    return every.withColumn("text", generalised(F.col("text"), F.col("spans")))


def private_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``documents``: personal data and disclosing words."""
    return sanitised(documents).select("doc_id", "spans")
