"""Source spec for the order system: one record per order line, fetched by customer key."""

from datetime import timedelta

from pageledger.schemas import BIGINT, INT, TIMESTAMP_NTZ, TEXT, struct_of
from pageledger.sources.spec import Field, SourceTable, SourceSpec

STOREFRONT = SourceSpec(
    name="storefront",
    entity="orders",
    parent=SourceTable(
        "orders",
        struct_of(
            o_orderkey=BIGINT,
            o_custkey=BIGINT,
            o_orderstatus=TEXT,
            o_orderpriority=TEXT,
        ),
        "o_orderkey",
        (
            Field("o.orderKey", "o_orderkey", BIGINT),
            Field("o.custKey", "o_custkey", BIGINT),
            Field("o.orderStatus", "o_orderstatus", TEXT),
            Field("o.orderPriority", "o_orderpriority", TEXT),
        ),
    ),
    child=SourceTable(
        "lineitem",
        struct_of(
            l_orderkey=BIGINT,
            l_partkey=BIGINT,
            l_linenumber=INT,
            l_shipdate=TIMESTAMP_NTZ,
        ),
        "l_orderkey",
        (
            Field("l.lineNumber", "l_linenumber", INT),
            Field("l.partKey", "l_partkey", BIGINT),
            Field("l.shipDate", "l_shipdate", TIMESTAMP_NTZ),
        ),
    ),
    key_lists={"customer_keys": "o_custkey"},
    entity_key=("o_orderkey", "l_linenumber"),
    version="l_shipdate",
    child_order=("l_linenumber",),
    lease=timedelta(seconds=600),
    repeats_entities=True,
)
