"""Jobs about how customers pay: unusual payments, merchants with shared customers, baskets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.plans.history import CONFORMED_TRANSACTIONS_SQL, conformed, document_rows, passed
from lakeshelf.sources.readers import read_table
from lakeshelf.workspace import written


def unusual_payments(transactions: DataFrame, days: int = 30, min_history: int = 5, factor: float = 5.0) -> DataFrame:
    """Payments above ``factor`` times the payer's mean of the ``days`` days before.

    Each payer's days are totalled first, so the moving window runs over one row per payer and
    day, however busy the payer. Only days with enough history are joined back, from a written
    table, so that adaptive execution can split a payer with many transactions.
    """
    daily = transactions.groupBy("person_id", "txn_day").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    before = Window.partitionBy("person_id").orderBy(F.unix_date("txn_day")).rangeBetween(-days, -1)
    history = daily.select(
        F.col("person_id").alias("payer"), F.col("txn_day").alias("day"),
        F.sum("n").over(before).alias("prior_n"), F.sum("total").over(before).alias("prior_total"),
    ).where(F.col("prior_n") >= min_history)
    known = written(history.withColumn("prior_avg", F.col("prior_total") / F.col("prior_n")).drop("prior_total"), "payer-days")
    same_day = (F.col("person_id") == F.col("payer")) & (F.col("txn_day") == F.col("day"))
    return (
        transactions.join(known, same_day).where(F.col("amount") > factor * F.col("prior_avg"))
        .select("person_id", "company_id", "amount", "txn_day", "prior_n", "prior_avg")
    )


def unusual_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payments far above what the payer spent in the 30 days before, for fraud review."""
    return unusual_payments(passed(conformed(document_rows(spark, data_dir))))


UNUSUAL_PAYMENT_ALERTS_SQL = f"""
WITH t AS (SELECT * FROM ({CONFORMED_TRANSACTIONS_SQL}) c WHERE feed = 'documents'),
daily AS (SELECT person_id, txn_day, count(*) AS n, sum(amount) AS total FROM t GROUP BY ALL),
prior AS (
  SELECT d.person_id, d.txn_day, sum(h.n)::BIGINT AS prior_n, sum(h.total) / sum(h.n) AS prior_avg
  FROM daily d JOIN daily h ON h.person_id = d.person_id AND h.txn_day BETWEEN d.txn_day - 30 AND d.txn_day - 1
  GROUP BY ALL HAVING sum(h.n) >= 5
)
SELECT person_id, company_id, amount, txn_day, prior_n, prior_avg
FROM t JOIN prior USING (person_id, txn_day) WHERE amount > 5 * prior_avg
"""


def merchant_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed merchant with each of its paying customers, once."""
    rows = read_table(spark, data_dir, "daily_batches").where("person_id IS NOT NULL")
    return rows.join(read_table(spark, data_dir, "companies").select("company_id"), "company_id", "left_semi").select(
        "company_id", "person_id"
    ).distinct()


def baskets(pairs: DataFrame) -> DataFrame:
    """``merchants, payers``: every set of merchants that some customers use, and how many do."""
    sets = pairs.groupBy("person_id").agg(F.array_sort(F.collect_set("company_id")).alias("merchants"))
    return sets.groupBy("merchants").agg(F.count("*").alias("payers"))


def shared_customers(pairs: DataFrame, top: int = 10) -> DataFrame:
    """For each merchant, the ``top`` merchants with the most similar sets of payers.

    ``pairs (company_id, person_id)`` are distinct. Payers with the same merchants are counted
    once, with their number, so the pairs of merchants within a set arise once per set.
    """
    sets = written(baskets(pairs), "baskets")
    sizes = sets.select(F.explode("merchants").alias("id"), "payers").groupBy("id").agg(F.sum("payers").alias("size"))
    both = (
        sets.where(F.size("merchants") > 1)
        .select("merchants", "payers", F.explode("merchants").alias("company_id"))
        .select("company_id", "payers", F.explode("merchants").alias("other_id"))
        .where("company_id != other_id")
        .groupBy("company_id", "other_id").agg(F.sum("payers").alias("shared"))
    )
    similarity = F.col("shared") / (F.col("own_size") + F.col("other_size") - F.col("shared"))
    best = Window.partitionBy("company_id").orderBy(F.desc("similarity"), "other_id")
    return (
        both.join(sizes.select(F.col("id").alias("company_id"), F.col("size").alias("own_size")), "company_id")
        .join(sizes.select(F.col("id").alias("other_id"), F.col("size").alias("other_size")), "other_id")
        .withColumn("similarity", similarity)
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
        .select("company_id", "position", "other_id", "shared", "similarity")
    )


def merchant_shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants whose paying customers overlap most with each merchant's own."""
    return shared_customers(merchant_payers(spark, data_dir))


MERCHANT_SHARED_CUSTOMERS_SQL = """
WITH p AS (
  SELECT DISTINCT company_id, person_id FROM daily_batches
  WHERE person_id IS NOT NULL AND company_id IN (SELECT company_id FROM companies)
), sizes AS (SELECT company_id, count(*) AS n FROM p GROUP BY company_id),
shared AS (
  SELECT a.company_id, b.company_id AS other_id, count(*)::BIGINT AS shared
  FROM p a JOIN p b ON a.person_id = b.person_id AND a.company_id <> b.company_id GROUP BY ALL
), scored AS (
  SELECT s.*, shared / (x.n + y.n - shared) AS similarity
  FROM shared s JOIN sizes x ON x.company_id = s.company_id JOIN sizes y ON y.company_id = s.other_id
)
SELECT company_id, (row_number() OVER (PARTITION BY company_id ORDER BY similarity DESC, other_id))::INTEGER AS position,
       other_id, shared, similarity
FROM scored QUALIFY position <= 10
"""


def _frequent_pairs(sets: DataFrame, least: int) -> DataFrame:
    """``items, freq`` of the pairs that at least ``least`` of the sorted ``items`` of ``sets`` hold."""
    rest = F.slice("items", F.col("place") + 2, F.size("items"))
    both = sets.select("items", F.posexplode("items").alias("place", "one")).select("one", F.explode(rest).alias("other"))
    counted = both.groupBy("one", "other").agg(F.count("*").alias("freq")).where(F.col("freq") >= least)
    return counted.select(F.array("one", "other").alias("items"), "freq")


def frequent_sets(pairs: DataFrame, percent: int = 1) -> DataFrame:
    """``merchants, payers, lift`` of all sets of two or more merchants that at least ``percent``
    per cent of the customers in ``pairs (company_id, person_id)`` use together.

    Merchants and pairs are counted first. A merchant in a larger frequent set has two frequent
    partners at least, so the search for larger sets gets only such merchants, and only customers
    who use three of them.
    """
    spark = pairs.sparkSession
    sets = pairs.groupBy("person_id").agg(F.array_sort(F.collect_set("company_id")).alias("items")).select("items")
    sets = written(sets, "payer-sets")
    total = sets.count()
    least = max(-(-total * percent // 100), 1)
    merchants = sets.select(F.explode("items").alias("id")).groupBy("id").agg(F.count("*").alias("freq"))
    single = {row.id: row.freq / total for row in merchants.where(F.col("freq") >= least).collect()}  # merchants
    if not single:
        return spark.createDataFrame([], "merchants array<string>, payers bigint, lift double")

    def only(ids) -> DataFrame:
        return sets.select(F.filter("items", lambda item: item.isin(*ids)).alias("items"))

    found = written(_frequent_pairs(only(single), least), "merchant-pairs")
    partners = found.select(F.explode("items").alias("id")).groupBy("id").count().where("count > 1")
    linked = [row.id for row in partners.collect()]  # merchants
    if linked:
        larger = written(only(linked).where(F.size("items") > 2), "larger-sets")
        if (left := larger.count()) >= least:
            model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / left).fit(larger)
            found = found.unionByName(model.freqItemsets.where(F.size("items") > 2))
    share = F.create_map(*[F.lit(x) for pair in sorted(single.items()) for x in pair])
    ids = F.array_sort("items")
    by_chance = F.aggregate(ids, F.lit(1.0), lambda product, item: product * share[item])
    return found.select(
        ids.alias("merchants"), F.col("freq").alias("payers"), (F.col("freq") / total / by_chance).alias("lift")
    )


def merchant_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sets of merchants that at least 1 % of the paying customers use together."""
    return frequent_sets(merchant_payers(spark, data_dir))
