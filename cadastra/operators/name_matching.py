"""Link partner rows that name the same person or company despite spelling,
accent and encoding differences.

1. Every name is normalised in the JVM: UTF-8-read-as-Latin-1 text is
   repaired, accents are stripped, case, punctuation and spacing are
   ignored.
2. Names are linked if one insertion, deletion or substitution turns one
   into the other.  Only names sharing the partner tax id (or both without
   one) are compared, so a common name never links different tax ids.
3. One edit leaves the beginning or the end of a name as it was.  So names go
   on only if another name of the same tax id begins or ends like them, which
   is true of few.
4. Those are looked up by what is left without the character at one place (a
   substitution), or by the shorter name itself (an insertion or deletion).
   Every name is linked to the least name found so (a star, one edge per
   member), never to every other member, and connected components turn links
   into clusters.

Every name is moved a fixed number of times, and only names with a similar
beginning or end are moved once more for each of their characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import repair_mojibake, squash_space, strip_accents
from cadastra.operators.joins import broadcast_if_small
from cadastra.operators.ownership import connected_components
from cadastra.session import stored

# Numbers of 8 bytes each, so more of them than of other rows are small.
BROADCAST_MAX_IDS = 2_000_000


def match_key(c) -> F.Column:
    """Name as compared: repaired, accents stripped, upper case, letters and
    digits of any script and single spaces only."""
    cleaned = F.upper(strip_accents(repair_mojibake(c)))
    return squash_space(F.regexp_replace(cleaned, r"[^\p{L}\p{N} ]", " "))


def edit_keys(name: F.Column) -> F.Column:
    """``(place, text, own)`` keys by which names one edit apart meet.

    Names that differ in the character at one place share the rest and that
    place.  A name with one character more meets the shorter name itself, at
    place 0; ``own`` marks the shorter one."""
    n = F.length(name)
    shortened = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.struct(i.alias("place"), F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, n)).alias("text"), F.lit(False).alias("own")),
    )
    longer = F.array_distinct(F.transform(shortened, lambda k: F.struct(F.lit(0).alias("place"), k["text"].alias("text"), F.lit(False).alias("own"))))
    itself = F.array(F.struct(F.lit(0).alias("place"), name.alias("text"), F.lit(True).alias("own")))
    return F.concat(itself, longer, shortened)


def end_keys(name: F.Column) -> F.Column:
    """``(first, size, text)`` keys, of which names one edit apart share one or
    more: the characters at the beginning and at the end, just under half of
    the name.  How many depends on the length, so a name whose length is the
    least for its size has the keys of the size below, too."""
    n = F.length(name)

    def ends(size: F.Column) -> F.Column:
        k = (2 * size).cast("int")
        return F.array(
            F.struct(F.lit(True).alias("first"), size.alias("size"), name.substr(F.lit(1), k).alias("text")),
            F.struct(F.lit(False).alias("first"), size.alias("size"), name.substr(n - k + 1, k).alias("text")),
        )

    own, below = F.floor(n / 4), F.floor((n - 1) / 4)
    return F.when(own == below, ends(own)).otherwise(F.concat(ends(own), ends(below)))


def linked_names(names: DataFrame) -> DataFrame:
    """``scope``, ``name`` and ``least`` of every name that is one edit or more
    such steps away from another name of its scope; ``least`` is the least name
    that is reached so.  ``names`` has the columns ``scope`` and ``name``, both
    without NULL, and may repeat rows."""
    # Only hashes are dealt out for all names.  Where they are equal by chance,
    # more names than needed go on.
    names = names.where(F.col("name") != "").withColumn("id", F.xxhash64("scope", "name"))
    alike = Window.partitionBy("ends")
    similar = (
        names.select("scope", "id", F.explode(end_keys(F.col("name"))).alias("k"))
        .select("id", F.xxhash64("scope", "k").alias("ends"))
        .select("id", F.min("id").over(alike).alias("lo"), F.max("id").over(alike).alias("hi"))
        .where("lo < hi")
        .select("id")
        .distinct()
    )
    similar = broadcast_if_small(stored(similar, "similar-names"), BROADCAST_MAX_IDS, otherwise="merge")
    similar = stored(names.join(similar, "id", "left_semi").distinct(), "names-compared")
    # A key's names differ in one character, so they are never many.  Two
    # hashes of 64 bits stand for the key.
    meeting = Window.partitionBy("h1", "h2")
    hub = F.when(F.col("place") == 0, F.min(F.when(F.col("own"), F.col("id"))).over(meeting)).otherwise(F.min("id").over(meeting))
    edges = (
        similar.select("scope", "id", F.explode(edit_keys(F.col("name"))).alias("k"))
        .select("id", "k.place", "k.own", F.xxhash64("scope", "k.place", "k.text").alias("h1"), F.xxhash64("k.text", "k.place", "scope").alias("h2"))
        .select("id", hub.alias("hub"))
        .where("id != hub")
        .distinct()
    )
    linked = similar.join(connected_components(stored(edges, "name-links"), "id", "hub").withColumnRenamed("node", "id"), "id")
    least = linked.groupBy("label").agg(F.min("name").alias("least"))
    return stored(linked.join(least, "label").select("scope", "name", "least"), "linked-names")


def _varied_rows(named: DataFrame, linked: DataFrame, scope: F.Column, name_col: str) -> DataFrame:
    """The rows of ``named`` whose cluster has more than one raw spelling.

    Most clusters have one, so they are told apart by hashes, and only the
    names of the others are moved as text."""
    name, raw = match_key(F.col(name_col)), F.col(name_col)
    links = linked.select(F.xxhash64("scope", "name").alias("name_hash"), F.xxhash64(F.concat_ws("|", "scope", "least")).alias("link"))
    alone = F.xxhash64(F.concat_ws("|", scope, F.coalesce(F.nullif(name, F.lit("")), raw)))
    rows = (
        named.withColumns({"name_hash": F.xxhash64(scope, name), "alone": alone})
        .join(broadcast_if_small(links, BROADCAST_MAX_IDS, otherwise="merge"), "name_hash", "left")
        .withColumn("cluster", F.coalesce("link", "alone"))
    )
    spelling = F.xxhash64(raw)
    varied = rows.groupBy("cluster").agg(F.min(spelling).alias("lo"), F.max(spelling).alias("hi")).where("lo < hi").select("cluster")
    varied = broadcast_if_small(stored(varied, "varied-clusters"), BROADCAST_MAX_IDS, otherwise="merge")
    return rows.join(varied, "cluster", "left_semi").select(*named.columns)


def name_clusters(partners: DataFrame, name_col: str = "_c2", id_col: str = "_c3", varied: bool = False) -> DataFrame:
    """One row per distinct (tax id, raw name): its match key and cluster.

    Columns: ``cnpj_ou_cpf_do_socio``, ``nome_do_socio_ou_razao_social``,
    ``nome_normalizado``, ``grupo`` (least ``tax id|match key`` of the
    cluster) and ``linhas`` (partner rows with that raw name and id).  With
    ``varied``, only those of clusters with more than one raw name.
    """
    named = partners.where(F.col(name_col).isNotNull()).select(id_col, name_col)
    scope = F.coalesce(F.col(id_col), F.lit(""))
    linked = linked_names(named.select(scope.alias("scope"), match_key(F.col(name_col)).alias("name")))
    if varied:
        named = _varied_rows(named, linked, scope, name_col)
    names = (
        named.groupBy(F.col(id_col).alias("cnpj_ou_cpf_do_socio"), F.col(name_col).alias("nome_do_socio_ou_razao_social"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .withColumns({"scope": F.coalesce("cnpj_ou_cpf_do_socio", F.lit("")), "name": match_key(F.col("nome_do_socio_ou_razao_social"))})
    )
    own = F.coalesce("least", F.nullif("name", F.lit("")), "nome_do_socio_ou_razao_social")
    return names.join(broadcast_if_small(linked), ["scope", "name"], "left").select(
        "cnpj_ou_cpf_do_socio",
        "nome_do_socio_ou_razao_social",
        F.col("name").alias("nome_normalizado"),
        F.concat_ws("|", "scope", own).alias("grupo"),
        "linhas",
    )
