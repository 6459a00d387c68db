import datetime as dt

from sortlake.plans import erasure
from sortlake.plans.erasure import  erase_rows
from sortlake.plans.staging import staged_plan


def test_a_stop_at_any_move_loses_and_repeats_no_row(spark, tmp_path, monkeypatch):
    move, gone = erasure._move, spark.createDataFrame([(3,)], "id bigint")
    stopped = []
    for stop in range(9):
        path, spare, moves = str(tmp_path / f"{stop}"), str(tmp_path / f"{stop}-spare"), []
        spark.range(90).repartition(3).write.parquet(path)

        def moved_until_stop(*args, stop=stop, moves=moves):
            if len(moves) == stop:
                raise OSError("stopped")
            moves.append(args)
            move(*args)

        monkeypatch.setattr(erasure, "_move", moved_until_stop)
        try:
            erase_rows(spark, path, spare, "id", gone)
        except OSError:
            stopped.append(stop)
        monkeypatch.setattr(erasure, "_move", move)
        assert erase_rows(spark, path, spare, "id", gone)[1] == 89
        assert sorted(r.id for r in spark.read.parquet(path).collect()) == [i for i in range(90) if i != 3]
        if stop not in stopped:
            break
    # The mark moves first and last, and at least one file in between.
    assert len(stopped) >= 3 and stopped == list(range(stop))
