from stallwatch.ml import network, shards, training
from stallwatch.ml.split import TimeSplit
from tests.test_models import make_synthetic_rows


def test_driver_receives_one_aggregate_of_all_shards_per_epoch(spark, monkeypatch):
    original_total, received = shards.total, []

    def spy_total(batches):
        result = original_total(batches)
        received.append((sum(batch.num_rows for batch in batches), result.fit_rows))
        return result

    monkeypatch.setattr(shards, "total", spy_total)
    df = make_synthetic_rows(spark, 10_000, next_month_price="double(id % 7)")
    split = TimeSplit.of(df)
    network.fit_network(
        df, split, network.NetworkSettings(stopping=training.EarlyStopping(1))
    )
    assert (
        training.shard_count(split.fit_rows) == 3
        and received == [(1, split.fit_rows)] * 2
    )
