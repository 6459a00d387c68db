import random

from sortlake.operators.recommend import BLOCK, fit_tastes, held_back, numbered, placement, recommended


def test_numbers_have_no_gaps(spark):
    names = spark.createDataFrame([(f"u{i % 500}",) for i in range(900)] + [(None,)], "name string")
    rows = numbered(names, "name", "no").collect()
    assert sorted(r.no for r in rows) == list(range(500)) and len({r.name for r in rows}) == 500


def test_users_get_new_items_of_their_taste(spark):
    rng = random.Random(4)
    n_items = 3 * BLOCK
    # Made-up pairs: even users take even items, odd users odd ones.
    pairs = {(u, i) for u in range(300) for i in rng.sample(range(u % 2, n_items, 2), 12)}
    pairs |= {(300, i) for i in range(n_items - 2)} | {(301, i) for i in range(n_items)}
    df = spark.createDataFrame(sorted(pairs), "user_no int, item_no int").cache()
    held = held_back(df).cache()
    left = df.join(held, ["user_no", "item_no"], "left_anti")
    assert 10 < held.count() < 60
    assert placement(fit_tastes(left), held, left) < 0.35

    by_user = {}
    for r in recommended(fit_tastes(df), df, 5).orderBy("user_no", "rank").collect():
        by_user.setdefault(r.user_no, []).append(r)
    assert 301 not in by_user and {r.item_no for r in by_user.pop(300)} == {n_items - 2, n_items - 1}
    assert len(by_user) == 300
    for user, rows in by_user.items():
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5] and len({r.item_no for r in rows}) == 5
        assert not {(user, r.item_no) for r in rows} & pairs
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    fitting = sum(r.item_no % 2 == u % 2 for u, rows in by_user.items() for r in rows)
    assert fitting > 0.95 * 5 * 300
