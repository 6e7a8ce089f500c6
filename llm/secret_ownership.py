"""Credentials in texts, told apart from copied examples by who holds them across the corpus.

Three kinds of spans are always reported: values assigned to a password-like name, access
key ids, and long hexadecimal numbers. The hash of every candidate is counted over distinct
repositories and owners of the whole corpus. Other long tokens of mixed capitals, small
letters and digits are added as kind ``owned`` unless at least ``COPIED_OWNERS`` owners hold
them: such a token is an example that people copy.

Everything is a column expression. Nulls read as empty texts; a missing owner counts as one
owner. Repeated rows get equal results; an empty table gives an empty result. Offsets are in
code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import shared_folder, stored
from llm.texts import id_order, text_version

#: Kind, pattern and group of the secret value, in the order that breaks ties.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1),
    ("access", r"AKIA[A-Z0-9]{12,}", 0),
    ("hex", r"[0-9a-f]{32,}", 0),
    ("owned", r"[A-Za-z0-9_-]{24,}", 0),
)
MIN_ASSIGNED = 8
#: From this number of distinct owners on, a value is a copied example.
COPIED_OWNERS = 3
MASK = "[secret]"

_SPANS = "array<struct<start:int,rank:int,kind:string,stop:int,hash:string>>"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int) -> Column:
    """All matches of a pattern with their places, found from the text between them."""
    every = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), every(0).alias("found"), every(group).alias("value"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        stop = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop"), part["value"].alias("hash"))
        return F.struct(stop.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(_SPANS)
    placed = F.aggregate(F.filter(parts, lambda x: x["found"].isNotNull()), F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add)
    return F.when(text.rlike(pattern), placed["spans"]).otherwise(nothing)


def candidate_spans(text: Column) -> Column:
    """Spans of all kinds in a text, by start and kind, each with the hash of its value."""
    text = F.coalesce(text, F.lit(""))
    found = [_spans(text, rank, *kind) for rank, kind in enumerate(KINDS)]
    base = F.concat(F.filter(found[0], lambda x: F.length(x["hash"]) >= MIN_ASSIGNED), *found[1:3])
    mixed = F.filter(found[3], lambda x: x["hash"].rlike("[0-9]") & x["hash"].rlike("[A-Z]") & x["hash"].rlike("[a-z]"))
    return F.array_sort(F.transform(F.concat(base, mixed), lambda x: x.withField("hash", F.sha2(x["hash"], 256))))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each candidate ``hash``."""
    held = candidates.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def secrets(docs: DataFrame, folder: str, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Per document its ``spans``, each with the ``repositories`` and ``owners`` that hold its value.

    ``repository`` and ``owner`` name the columns that tell whose text it is; a repository
    belongs to one owner.
    """
    rows = docs.select("doc_id", id_order().alias("doc"), text_version().alias("version"), F.col(repository).cast("string").alias("repository"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), candidate_spans(F.col("text")).alias("spans"))
    found = stored(rows, folder, "secret-candidates")
    each = found.where(F.size("spans") > 0).select("doc", "version", "repository", "owner", F.explode("spans").alias("span")).select("*", "span.hash")
    judged = each.drop("owner", "repository").distinct().join(ownership(each), "hash")
    kept = judged.where((F.col("span.kind") != "owned") | (F.col("owners") < COPIED_OWNERS))
    span = F.struct("span.start", "span.rank", "span.kind", "span.stop", "span.hash", "repositories", "owners")
    # An added token that overlaps a span of another kind says nothing new.
    spans = kept.groupBy("doc", "version").agg(F.sort_array(F.collect_list(span)).alias("all"))
    apart = lambda x: (x["kind"] != "owned") | ~F.exists("all", lambda y: (y["kind"] != "owned") & (y["start"] < x["stop"]) & (x["start"] < y["stop"]))
    spans = spans.select("doc", "version", F.filter("all", apart).alias("spans"))
    return found.select("doc_id", "doc", "version").join(spans, ["doc", "version"], "left").withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of every document; each document is a repository and its source the owner."""
    found = secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), shared_folder(spark))
    base = F.filter("spans", lambda x: x["kind"] != "owned")
    number = lambda of: F.size(F.filter("spans", of)).cast("long")
    of_kind = lambda kind: number(lambda x: x["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    return found.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        number(lambda x: x["owners"] >= COPIED_OWNERS).alias("n_copied"), number(lambda x: x["owners"] == 1).alias("n_one_owner"),
    )


def mask_secrets(docs: DataFrame, folder: str, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The documents with every reported span replaced by a mark; ``n_chars`` follows if there is one."""
    found = secrets(docs, folder, repository, owner).where(F.size("spans") > 0).select(F.col("doc").alias("__doc"), F.col("version").alias("__version"), F.col("spans").alias("__spans")).distinct()
    joined = docs.join(found, (id_order() == F.col("__doc")) & (text_version() == F.col("__version")), "left")

    def add(so_far: Column, span: Column) -> Column:
        piece = F.concat(F.substring(F.col("text"), so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(MASK))
        return F.struct(F.greatest(so_far["at"], span["stop"]).alias("at"), F.concat(so_far["text"], F.when(span["start"] >= so_far["at"], piece).otherwise("")).alias("text"))

    done = F.aggregate("__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add)
    masked = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    out = joined.withColumn("text", masked)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(*docs.columns)
