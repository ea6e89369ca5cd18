from shoplake.session import sizing_conf


def test_sizing_grows_with_input_and_is_capped():
    small = int(sizing_conf(10**8)["spark.sql.shuffle.partitions"])
    tb = int(sizing_conf(2**40)["spark.sql.shuffle.partitions"])
    huge = int(sizing_conf(100 * 2**40)["spark.sql.shuffle.partitions"])
    assert small == 200 and 200 < tb < huge and huge == 50_000
    assert sizing_conf(2**40)["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)
