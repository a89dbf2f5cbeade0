"""The daily model training stream reads each input row once and pre-aggregates without changing the result."""

from pyspark.sql.functions import col, when

from kinreach.sources.archive import Archive
from kinreach.sources.lines import parse_id_pairs
from kinreach.sources.replay import FileStreamReplay, batch_id_round_robin
from kinreach.storage.tables import TableStore
from kinreach.streaming import training
from kinreach.streaming.batches import running
from kinreach.streaming.idmap import held_bids
from tests.odd_tables import DAYS
from tests.support import assert_matches_statement, run_sql


def test_edge_case_rows_are_read_once_buffered_and_relabelled(
    spark, odd_archive, folder
):
    """One day's ID map arrives entirely in the last batch; the others span two. Some conversions arrive after all bids."""
    tables = Archive(spark, odd_archive)
    store = TableStore(folder / "store")
    idmap_batch_id = when(col("log_day") == DAYS[0], 2).otherwise(
        1 + batch_id_round_robin(2)
    )
    bid_replay = FileStreamReplay(
        tables.bid_log(), batch_id_round_robin(2), folder / "bids"
    )
    idmap_replay = FileStreamReplay(
        tables.idmap_lines(), idmap_batch_id, folder / "idmap"
    )
    conversion_replay = FileStreamReplay(
        tables.match_lines(), batch_id_round_robin(3), folder / "lines"
    )
    query = training.start_training_stream(
        bid_replay.stream,
        parse_id_pairs(idmap_replay.stream),
        conversion_replay.stream,
        tables.cids(),
        store,
        0,
    )
    buffered_counts = []
    with running(query) as process_available:
        for batch_id in range(3):
            for file_replay in (bid_replay, idmap_replay, conversion_replay):
                file_replay.land(batch_id)
            process_available()
            buffered_counts.append(held_bids(store))
    assert_matches_statement(store.read(training.MODELS), odd_archive, "daily_models")

    bids_per_day = dict(
        run_sql(
            odd_archive,
            "SELECT log_day::TEXT, count(*) FROM training_bids GROUP BY ALL",
        )
    )
    assert buffered_counts[1] == {
        day: bids_per_day[day] for day in (str(DAYS[0]), "2024-03-02")
    }
    assert buffered_counts[2] == {"2024-03-02": bids_per_day["2024-03-02"]}

    source_tables = ("bid_log", "idmap_lines", "match_lines")
    input_row_count = sum(
        run_sql(odd_archive, f"SELECT count(*) FROM {table}")[0][0]
        for table in source_tables
    )
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == input_row_count
    )
