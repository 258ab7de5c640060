"""Evaluation jobs over fixed stand-in scores of the corpus.

The stand-in score of a distinct corpus row is
``((email_id * 7919) mod 71 + 30 * y) / 100``: deterministic, tied, and higher
for spam, so the evaluation operators can be checked without training a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import corpus as C
from mailsieve.operators import evaluation as E
from mailsieve.plans.training_data import DISTINCT_CORPUS_CTE
from mailsieve.session import prepare_session
from mailsieve.sources.tables import read_table


def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """``email_id, y, score`` for every distinct corpus row."""
    prepare_session(spark)
    rows = C.with_target(C.distinct_rows(read_table(spark, root, "spam_corpus")
                                         .select("email_id", "label")))
    score = ((F.col("email_id") * 7919) % 71 + 30 * F.col("y")).cast("double") / 100
    return rows.select("email_id", "y", score.alias("score"))


SCORED_CTE = f"""{DISTINCT_CORPUS_CTE},
scored AS (SELECT email_id, y, CAST((email_id * 7919) % 71 + 30 * y AS DOUBLE) / 100 AS score
           FROM (SELECT email_id, CASE WHEN label IS NOT DISTINCT FROM 'ham' THEN 0 ELSE 1 END AS y FROM dc))"""


def classification_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision and recall at ``score > threshold``."""
    return E.confusion(stand_in_scores(spark, root), threshold)


CLASSIFICATION_METRICS_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT count(*) FILTER (WHERE score > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND y = 0) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE score <= 0.5 AND y = 0) AS tn
      FROM scored)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the stand-in scores, from the origin."""
    return E.roc_curve(stand_in_scores(spark, root))


ROC_CTE = f"""{SCORED_CTE},
ps AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM scored GROUP BY score),
cum AS (SELECT score, pos, neg, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
               row_number() OVER w AS point
        FROM ps WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pn AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM scored),
curve AS (
  SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
  UNION ALL
  SELECT CAST(point AS INTEGER), score, CASE WHEN N = 0 THEN 0.0 ELSE cn / N END,
         CASE WHEN P = 0 THEN 0.0 ELSE cp / P END FROM cum, pn)"""

ROC_CURVE_SQL = f"WITH {ROC_CTE}\nSELECT point, threshold, fpr, tpr FROM curve"


def roc_grid(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in ROC curve on 101 evenly spaced false positive rates."""
    return E.roc_grid(roc_curve(spark, root), spark)


GRID_CTE = f"""{ROC_CTE},
pf AS (SELECT fpr, min(tpr) AS lo, max(tpr) AS hi FROM curve GROUP BY fpr),
seg AS (SELECT fpr AS f0, hi AS hi0, lead(fpr) OVER (ORDER BY fpr) AS f1, lead(lo) OVER (ORDER BY fpr) AS lo1 FROM pf),
g AS (SELECT CAST(i AS INTEGER) AS i, i * 0.01::DOUBLE AS x FROM range(101) t(i)),
grid AS (
  SELECT g.i, g.x AS fpr,
         CASE WHEN g.i = 0 THEN 0.0 WHEN s.f1 IS NULL THEN s.hi0
              ELSE s.hi0 + (s.lo1 - s.hi0) * (g.x - s.f0) / (s.f1 - s.f0) END AS tpr
  FROM g LEFT JOIN seg s ON g.x >= s.f0 AND (s.f1 IS NULL OR g.x < s.f1))"""

ROC_GRID_SQL = f"WITH {GRID_CTE}\nSELECT i, fpr, tpr FROM grid"


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the 101-point grid curve (as reported) and under the exact curve."""
    return E.auc_both(stand_in_scores(spark, root), spark)


ROC_AUC_SQL = f"""WITH {GRID_CTE},
ga AS (SELECT COALESCE(sum((fpr - lf) * (tpr + lt) / 2), 0.0) AS auc_grid
       FROM (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY i) AS lf, lag(tpr) OVER (ORDER BY i) AS lt FROM grid)),
ea AS (SELECT CASE WHEN P = 0 OR N = 0 THEN 0.0
                   ELSE sum(neg * (2 * cp - pos)) / (2.0 * P * N) END AS auc_exact
       FROM cum, pn GROUP BY P, N)
SELECT auc_grid, COALESCE((SELECT auc_exact FROM ea), 0.0) AS auc_exact FROM ga"""
