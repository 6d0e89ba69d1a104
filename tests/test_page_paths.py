from collections import Counter
from itertools import groupby
from random import Random

from sessionlens.operators.page_paths import find_frequent_paths
from tests.comparing import assert_rows_equal
from tests.rows import make_action, make_df


def test_frequent_paths_match_brute_force_across_hour_and_chunk_boundaries(spark):
    rng = Random(0)
    shared_path = rng.choices(range(4), k=30)
    page_views = {
        str(index): rng.choices(range(3), k=rng.randint(1, 40))
        + (shared_path if index < 5 else [])
        for index in range(40)
    }
    session_counts = Counter()
    for pages in page_views.values():
        sequence = [str(page) for page, _ in groupby(pages)]
        session_counts.update(
            {
                ">".join(sequence[start:end])
                for end in range(len(sequence) + 1)
                for start in range(end - 1)
            }
        )
    expected = [
        (path, path.count(">") + 1, count, count / 40)
        for path, count in session_counts.items()
        if count >= 5
    ]
    rows = [
        make_action(session_id, 1500 * step, page_id=page)
        for session_id in page_views
        for step, page in enumerate(page_views[session_id])
    ]

    assert_rows_equal(
        find_frequent_paths(
            make_df(spark, "user_visit_action", rows + rows[:50]), stretch_length=4
        ),
        expected,
    )
    assert max(length for _, length, *_ in expected) > 16
