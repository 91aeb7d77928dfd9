from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from segmill.llm import queries
from segmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import documents, generate_text, uses_python_udf

LONG_TEXT = generate_text(1, 100_000)
ROWS = [
    *((1, "Café Noir"), (2, "CAFé noir"), (3, "CAFÉ NOIR"), (4, "café noir ")),
    *((5, None), (6, ""), (None, "")),
    *((7, LONG_TEXT + "a"), (8, LONG_TEXT + "b"), (9, LONG_TEXT.upper() + "A")),
    *((10, "twin"), (10, "twin"), (None, "nameless")),
    *((100 + n, "Hot" if n % 2 else "hot") for n in range(60)),
]
EXPECTED = [
    *((None, None, 1, True), (None, 6, 3, False)),
    *(
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 3, False),
        (6, 6, 3, True),
    ),
    *(
        (7, 9, 2, False),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (10, 10, 2, False),
        (10, 10, 2, True),
    ),
    *((100 + n, 159, 60, n == 59) for n in range(60)),
]
SETTINGS = {
    "plain": {},
    "salted": {"rows_per_salt": 1},
    "all digests collide": {
        "rows_per_salt": 10,
        "digest": lambda content: F.length(content) * 0,
    },
}


@pytest.mark.parametrize("settings", SETTINGS.values(), ids=SETTINGS)
def test_keeps_largest_id_per_duplicate_group(spark, settings):
    docs = documents(spark, ROWS, partitions=5)
    assert (
        collect_sorted_rows(
            find_exact_duplicates(docs, **settings),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
        )
        == EXPECTED
    )
    deduplicated_df = drop_exact_duplicates(docs, **settings)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id, *_, is_kept in EXPECTED if is_kept
    ]
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) <= set(ROWS)


def test_digest_uses_ascii_lowercased_text(spark):
    result = find_exact_duplicates(documents(spark, [(1, "CAFÉ")]))
    assert result.first().text_sha256 == sha256("cafÉ".encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_corpus):
    assert_matches_sql(
        queries.exact_dedup_query(spark, sample_corpus),
        queries.EXACT_COPIES_SQL,
        sample_corpus,
    )
    assert not uses_python_udf(drop_exact_duplicates(documents(spark, ROWS[:3])))
