"""DuckDB reference queries for the per-post jobs with their default arguments."""

from moodatlas.plans.inputs_sql import ANNOTATION_ITEMS, LEXICON_SCORED, tagged

_ALL_POSTS = tagged("country_posts")

CLEAN_TEXT = f"WITH {_ALL_POSTS} SELECT post_id, text FROM tagged"

TAG_TOPIC = (
    f"WITH {_ALL_POSTS} SELECT post_id, has_ukraine, has_russia, topic FROM tagged"
)

SCORE_LEXICON = f"""
WITH {_ALL_POSTS}, {LEXICON_SCORED}
SELECT post_id, n_positive, n_negative, sentiment FROM scored
"""

ANNOTATION_SCORES = f"WITH {ANNOTATION_ITEMS} SELECT * FROM items"
