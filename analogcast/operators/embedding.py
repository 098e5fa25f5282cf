"""Description vectors computed in Spark, without an outside model.

A vector is the L2-normalised hashed term-frequency vector of a description's
tokens (Spark ML ``HashingTF`` and ``Normalizer``). It depends on the token
multiset alone: no corpus statistics, so adding or changing one product never
changes another's vector, and a partial refresh equals a full rebuild.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.functions.text import tokens

EMBED_DIM = 256


def embed_descriptions(products: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """``product_id, vector`` (``dim`` doubles) for products with a description.

    ``description_digest`` tells which text a stored vector stands for.
    """
    toks = _described(products).withColumn("_tokens", tokens("description"))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim).transform(toks)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return unit.select("product_id", vector_to_array("_unit").alias("vector"), "description_digest")


def _described(products: DataFrame) -> DataFrame:
    return (products.filter(F.col("description").isNotNull())
            .select("product_id", "description", F.sha2("description", 256).alias("description_digest")))


def stale_descriptions(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products of ``catalog`` that ``stored`` holds no vector for, or one of another text."""
    return _described(catalog).join(stored, ["product_id", "description_digest"], "left_anti")


def refresh_embeddings(stored: DataFrame, catalog: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """Vectors in step with ``catalog``, embedding only what ``stored`` lacks.

    ``stored`` is an earlier result of :func:`embed_descriptions` or of this
    function. Vectors of unchanged descriptions are carried over as they are;
    those of deleted products and of products without a description are dropped.
    """
    current = _described(catalog).select("product_id", "description_digest")
    carried = (stored.join(current, ["product_id", "description_digest"], "left_semi")
               .select("product_id", "vector", "description_digest"))
    return carried.unionByName(embed_descriptions(stale_descriptions(stored, catalog), dim))
