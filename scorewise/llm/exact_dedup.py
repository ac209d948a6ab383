"""Exact duplicates by chunk recipes, in DataFrame functions alone.

Every text is cut where its own content says so, which makes equal passages
into equal chunks. A chunk gets a short identifier, which is verified over the
whole corpus: should two different chunks share one, both keep their full
digest. A document is then its recipe, the ordered list of its chunks'
identifiers, and documents are equal when their recipes are. The texts
are never shuffled; only recipes and digests move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm.removal import numbered, without_rows
from scorewise.session import cut_lineage

#: A chunk ends after a word that ends in one of these letters, a full stop or
#: comma, and white space, once it has the least length; else at the greatest.
CHUNK_PATTERN = r"(?s).{512,8192}?(?:[aeinst][.,]\s)|.{1,8192}"
#: Parts of every join key.
SALTS = 16


def _recipes(documents: DataFrame) -> DataFrame:
    """Each document's id, row number, text digest and chunk digests, written once."""
    text = F.coalesce("text", F.lit(""))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))
    return cut_lineage(documents.select(
        "id", "row", F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks, lambda chunk: F.unhex(F.sha2(chunk, 256))).alias("digests")))


def _identifier(digest):
    return F.substring(digest, 1, 8)


def _shared_identifiers(recipes: DataFrame) -> list[bytes]:
    """Identifiers that stand for more than one chunk.

    With 64 bits about n * n / 2 ** 65 of n chunks' identifiers are: none in a
    billion chunks, some hundred in 100 TB of text.
    """
    chunks = recipes.select(F.explode("digests").alias("digest"))
    found = (chunks.groupBy(_identifier("digest").alias("identifier"))
             .agg(F.count_distinct("digest").alias("chunks")).filter("chunks > 1"))
    return [bytes(row["identifier"]) for row in found.collect()]


def _grouped(documents: DataFrame) -> DataFrame:
    """Rows of id, row and text with their group: ``keep`` (the id and row that stay) and ``group_size``."""
    recipes = _recipes(documents)
    shared = F.array(*[F.lit(one) for one in _shared_identifiers(recipes)]).cast("array<binary>")
    recipes = recipes.withColumn("recipe", F.transform("digests", lambda digest: F.when(
        F.array_contains(shared, _identifier(digest)), digest).otherwise(_identifier(digest))))
    # A text can have very many copies: its group meets them in parts.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")).withColumn("salt", salts)
    return (recipes.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
            .join(groups, ["recipe", "salt"]).select("id", "row", "text_sha256", "keep", "group_size"))


def duplicate_groups(documents: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Find the documents whose texts are the same, byte for byte.

    Returns one row per document: its id, ``keep_id`` (the largest id of its
    group), ``group_size``, ``kept`` (whether this row stays) and
    ``text_sha256``. A null text counts as empty, and empty texts are equal. Of
    rows that share text and id just one is kept; a null id is below every
    other. No rows give no rows, and other columns are not read.
    """
    found = _grouped(documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                                      F.col(text_col).alias("text")))
    return found.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
                        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_duplicates(documents: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, all columns kept.

    The row that stays is that of ``duplicate_groups``. The others are found by number and
    left out where the documents are read.
    """
    rows, document = numbered(documents), F.col("document")
    found = _grouped(rows.select(document[id_col].alias("id"), "row", document[text_col].alias("text")))
    return without_rows(rows, found.filter(F.col("row") != F.col("keep.row")))
