from sortlake.plans import estimates
from tests.helpers import data_dir, duck


def test_commenters_within_ten_percent(spark):
    src = data_dir("sf0.01")
    got = {r.video_id: r.approx_commenters for r in estimates.approx_commenters_per_video(spark, src).collect()}
    exact = dict(duck(src).execute(estimates.APPROX_COMMENTERS_EXACT_SQL).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_daily_users_within_five_percent(spark):
    src = data_dir("sf0.01")
    got = {r.day: r.approx_users for r in estimates.approx_daily_active_users(spark, src).collect()}
    exact = dict(duck(src).execute(estimates.DAILY_ACTIVE_USERS_EXACT_SQL).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters(spark):
    src = data_dir("sf0.01")
    got = {r.term: r.approx_n for r in estimates.approx_top_comment_terms(spark, src).collect()}
    exact = {t: n for t, n in duck(src).execute(estimates.RAW_TERM_COUNTS_EXACT_SQL).fetchall()}
    total = sum(exact.values())
    must = {t for t, n in exact.items() if n >= 0.005 * total}
    never = {t for t, n in exact.items() if n < 0.004 * total}
    assert must <= got.keys() and not (never & got.keys())
    assert all(abs(got[t] - exact[t]) <= 0.001 * total for t in got)
