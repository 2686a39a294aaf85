"""The JDBC reader asks Spark for the right range-split read; no database is contacted."""

from __future__ import annotations

from ledgerlens.sources.jdbc import read_sql


class _Row(tuple):
    pass


class _Loaded:
    def __init__(self, log, opts):
        self.log, self.opts = log, opts

    def first(self):
        return _Row((3, 2000))


class _Reader:
    """Stands in for ``spark.read``, recording the options of every load."""

    def __init__(self, log):
        self.log, self.opts = log, {}

    def format(self, name):
        assert name == "jdbc"
        return _Reader(self.log)

    def options(self, **kw):
        self.opts.update(kw)
        return self

    def option(self, key, value):
        self.opts[key] = value
        return self

    def load(self):
        self.log.append(dict(self.opts))
        return _Loaded(self.log, self.opts)


class _Session:
    def __init__(self):
        self.log = []

    @property
    def read(self):
        return _Reader(self.log)


def test_range_split_read_by_table():
    spark = _Session()
    read_sql(spark, "jdbc:example://db", table="products", partition_column="product_id", num_partitions=4)
    bounds, data = spark.log
    assert "MIN(product_id)" in bounds["dbtable"] and "FROM products" in bounds["dbtable"]
    assert data["dbtable"] == "products"
    assert (data["partitionColumn"], data["lowerBound"], data["upperBound"], data["numPartitions"]) == (
        "product_id", "3", "2001", "4",
    )


def test_query_is_read_as_a_subquery():
    spark = _Session()
    read_sql(spark, "jdbc:example://db", query="SELECT * FROM products")
    (data,) = spark.log
    assert data["dbtable"] == "(SELECT * FROM products) ledgerlens_src"
    assert "partitionColumn" not in data
