"""DuckDB reference queries for the scorer evaluation jobs with their default arguments."""

from moodatlas.plans.inputs_sql import (
    ANNOTATION_ITEMS,
    LEXICON_SCORED,
    SCORED_POSTS,
    tagged,
)

EVALUATE_LEXICON = f"""
WITH rated AS (
    SELECT * FROM labeled_posts WHERE label IN ('positive', 'negative') AND tweet IS NOT NULL
),
{tagged("rated")}, {LEXICON_SCORED},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY topic ORDER BY sentiment)
        + (count(*) OVER (PARTITION BY topic, sentiment) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT topic,
    count(*) FILTER (label = 'positive' AND sentiment > 0.5) AS tp,
    count(*) FILTER (label = 'positive' AND sentiment <= 0.5) AS fn,
    count(*) FILTER (label = 'negative' AND sentiment > 0.5) AS fp,
    count(*) FILTER (label = 'negative' AND sentiment <= 0.5) AS tn,
    (tp + tn) / count(*) AS accuracy,
    (sum(mid_rank) FILTER (label = 'positive') - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM ranked GROUP BY topic
"""

SCORER_AGREEMENT = f"""
WITH {SCORED_POSTS}, {ANNOTATION_ITEMS}
SELECT location, count(*) AS n,
    count(*) FILTER (sentiment > 0.5 AND score > 0.5 OR sentiment < 0.5 AND score < 0.5) AS n_agree,
    count(*) FILTER (sentiment > 0.5 AND score < 0.5 OR sentiment < 0.5 AND score > 0.5)
        AS n_opposed,
    avg(abs(sentiment - score)) AS mean_abs_diff
FROM scored JOIN items USING (post_id) WHERE position = 1 AND score IS NOT NULL GROUP BY location
"""
