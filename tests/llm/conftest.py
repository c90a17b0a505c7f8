import pytest

from subscriber_analytics.llm.frames import BATCH_SETTINGS

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, x string, share int, part int"


@pytest.fixture
def docs(spark):
    """Documents from texts, or from (doc_id, text) pairs, with columns that jobs don't expect."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)

    def build(texts, lang="en"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame([(i, t, lang, "made up", None, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3)

    return build
