"""The self-referencing product category tree: paths, roots and tree totals.

Chains are walked by pointer jumping: each round joins every unresolved
category with the state of the ancestor it currently points at, so the
distance covered doubles per round and a chain of depth d resolves in about
log2(d) joins, each a join of the category table with itself. A chain that
reaches a missing id is broken at once, and one whose walked ids repeat an
id is in or behind a cycle. The walk keeps the ids and names met on the
way, which give both the name paths and the ancestor pairs used to roll
revenue up the tree. The driver only loops over segments of rounds; all
rows stay in Spark. A round reads the previous state twice, so the plan
doubles per round; when a segment leaves a chain open, the state is written
to the shared scratch folder and read back, which cuts the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY_SUM, line_amount
from ledgerline.sources.sinks import materialized, run_folder

PATH_SEPARATOR = " > "
# Rounds per segment: a segment covers chains of up to 2**_SEGMENT steps.
_SEGMENT = 3


def _step(state: DataFrame) -> DataFrame:
    """One pointer-jumping round: every active category adopts its ancestor's state."""
    anc = state.select(*[F.col(c).alias(f"a_{c}") for c in state.columns])
    joined = state.join(anc, state["ptr"] == anc["a_id"], "left")
    active = F.col("ptr").isNotNull() & ~F.col("broken")
    found = active & F.col("a_id").isNotNull()
    missing = active & F.col("a_id").isNull()
    ids = F.when(found, F.concat("a_ids", "ids")).otherwise(F.col("ids"))
    return joined.select(
        "id",
        F.when(found, F.col("a_ptr")).when(missing, F.lit(None)).otherwise(F.col("ptr")).alias("ptr"),
        ids.alias("ids"),
        F.when(found, F.concat("a_names", "names")).otherwise(F.col("names")).alias("names"),
        F.when(found, F.col("steps") + F.col("a_steps")).otherwise(F.col("steps")).alias("steps"),
        F.when(found, F.col("a_root")).otherwise(F.col("root")).alias("root"),
        # A chain that meets a category twice runs into a cycle.
        (F.col("broken") | missing | (found & F.col("a_broken"))
         | (F.size(F.array_distinct(ids)) < F.size(ids))).alias("broken"),
    )


def _walk(categories: DataFrame) -> DataFrame:
    """Pointer-jumping state per category once every chain has ended.

    Columns: id, ids and names (the chain from the furthest ancestor reached
    down to the category), steps, root (set once a root is reached) and
    broken (a missing id or a cycle stopped the walk). Rounds run lazily in
    segments of :data:`_SEGMENT`; one small job checks whether any chain is
    still open, and only then is the state written out and walked further.
    """
    state = categories.select(
        F.col("product_category_id").alias("id"),
        F.col("parent_product_category_id").alias("parent"),
        F.trim(F.col("name")).alias("name"),
    ).where(F.col("id").isNotNull()).dropDuplicates(["id"]).select(
        "id",
        F.col("parent").alias("ptr"),
        F.array("id").alias("ids"),
        F.array("name").alias("names"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        F.when(F.col("parent").isNull(), F.col("id")).alias("root"),
        F.lit(False).alias("broken"),
    )
    scratch = None
    segment = 0
    while True:
        for _ in range(_SEGMENT):
            state = _step(state)
        if state.where(F.col("ptr").isNotNull() & ~F.col("broken")).isEmpty():
            return state
        scratch = scratch or run_folder(categories.sparkSession, "category_walk")
        state = materialized(state, f"{scratch}/segment={segment}")
        segment += 1


def category_paths(categories: DataFrame) -> DataFrame:
    """Per category: root_category_id, depth, name path from the root, is_broken."""
    state = _walk(categories)
    unresolved = F.col("broken") | F.col("root").isNull()
    return state.select(
        F.col("id").alias("product_category_id"),
        F.when(unresolved, F.lit(None)).otherwise(F.col("root")).cast("bigint").alias("root_category_id"),
        F.when(unresolved, F.lit(None)).otherwise(F.col("steps")).cast("int").alias("depth"),
        F.when(unresolved, F.lit(None)).otherwise(F.array_join("names", PATH_SEPARATOR)).alias("path"),
        unresolved.alias("is_broken"),
    )


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Pairs (product_category_id, ancestor_id), each category included as its own ancestor.

    The ancestors are the distinct ids on the category's walked chain; a
    missing parent or a cycle ends the chain, and a cycle's members are
    each reached once.
    """
    return _walk(categories).select(
        F.col("id").alias("product_category_id"),
        F.explode(F.array_distinct("ids")).alias("ancestor_id"))


def revenue_by_category_tree(lines: DataFrame, products: DataFrame,
                             categories: DataFrame) -> DataFrame:
    """Per category: own revenue, revenue of its whole subtree, and subtree line count.

    Lines are totalled per product before any join (the hot product is
    combined map-side), so the tree joins carry one row per category.
    """
    per_product = (lines.groupBy("product_id")
                   .agg(F.sum(line_amount()).alias("_rev"), F.count(F.lit(1)).alias("_n")))
    prods = (products.where(F.col("product_category_id").isNotNull())
             .select("product_id", "product_category_id").dropDuplicates(["product_id"]))
    own = (per_product.join(prods, "product_id")
           .groupBy("product_category_id").agg(F.sum("_rev").alias("_rev"), F.sum("_n").alias("_n")))
    pairs = category_ancestors(categories)
    tree = (own.join(pairs, "product_category_id")
            .groupBy(F.col("ancestor_id").alias("product_category_id"))
            .agg(F.sum("_rev").alias("_tree"), F.sum("_n").alias("_tn")))
    ids = (categories.select("product_category_id").where(F.col("product_category_id").isNotNull())
           .distinct())
    return (ids.join(own, "product_category_id", "left").join(tree, "product_category_id", "left")
            .select("product_category_id",
                    F.coalesce("_rev", F.lit(0)).cast(MONEY_SUM).alias("own_revenue"),
                    F.coalesce("_tree", F.lit(0)).cast(MONEY_SUM).alias("tree_revenue"),
                    F.coalesce("_tn", F.lit(0)).cast("bigint").alias("lines")))


# DuckDB statements that state the same results, used as test oracles. The
# category walk is a recursive common table expression shared by all three.
CATEGORY_WALK_CTE = """
cats AS (
  SELECT DISTINCT ON (product_category_id) product_category_id AS id,
         parent_product_category_id AS parent, trim(name) AS name
  FROM product_categories WHERE product_category_id IS NOT NULL),
walk(id, cur, steps, names, seen) AS (
  SELECT id, id, 0, [name], [id] FROM cats
  UNION ALL
  SELECT w.id, c.parent, w.steps + 1, list_prepend(p.name, w.names), list_append(w.seen, c.parent)
  FROM walk w JOIN cats c ON c.id = w.cur JOIN cats p ON p.id = c.parent
  WHERE c.parent IS NOT NULL AND NOT list_contains(w.seen, c.parent)),
roots AS (
  SELECT w.id, w.cur AS root, w.steps, w.names FROM walk w JOIN cats c ON c.id = w.cur
  WHERE c.parent IS NULL),
paths AS (
  SELECT c.id AS product_category_id, r.root AS root_category_id,
         CAST(r.steps AS INTEGER) AS depth, array_to_string(r.names, ' > ') AS path,
         r.id IS NULL AS is_broken
  FROM cats c LEFT JOIN roots r ON r.id = c.id)"""

CATEGORY_PATHS_SQL = f"""
WITH RECURSIVE {CATEGORY_WALK_CTE}
SELECT * FROM paths
"""

REVENUE_BY_CATEGORY_TREE_SQL = f"""
WITH RECURSIVE {CATEGORY_WALK_CTE},
own AS (
  SELECT p.product_category_id,
         sum(CAST(round(CAST(l.order_qty AS DECIMAL(5,0)) * l.unit_price * (1 - l.unit_price_discount), 4)
                  AS DECIMAL(19,4))) AS rev, count(*) AS n
  FROM order_lines l
  JOIN (SELECT DISTINCT ON (product_id) product_id, product_category_id FROM products) p
    ON p.product_id = l.product_id
  WHERE p.product_category_id IS NOT NULL GROUP BY 1),
pairs AS (SELECT DISTINCT id AS product_category_id, unnest(seen) AS ancestor_id FROM walk),
tree AS (SELECT pr.ancestor_id AS product_category_id, sum(o.rev) AS rev, sum(o.n) AS n
         FROM own o JOIN pairs pr ON pr.product_category_id = o.product_category_id GROUP BY 1)
SELECT c.id AS product_category_id,
       CAST(coalesce(o.rev, 0) AS DECIMAL(38,4)) AS own_revenue,
       CAST(coalesce(t.rev, 0) AS DECIMAL(38,4)) AS tree_revenue,
       CAST(coalesce(t.n, 0) AS BIGINT) AS lines
FROM cats c LEFT JOIN own o ON o.product_category_id = c.id
LEFT JOIN tree t ON t.product_category_id = c.id
"""
