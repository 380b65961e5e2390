"""Avro and CSV round trips, external tables and the search index."""

import datetime as dt
import os

from helpers import product, products_df
from pricewright.operators.publish import PRICE_LIST_TABLE_COLUMNS, priced_documents, raw_documents, typed_price_list
from pricewright.schemas import RAW_DOCUMENT
from pricewright.sources.catalog import declare_csv_table
from pricewright.sources.formats import read_avro, write_avro, write_csv
from pricewright.sources.search_index import DocumentIndex, bulk_actions


def test_avro_round_trip_keeps_odd_text_and_times(spark, tmp_dir):
    rows = [
        product(1, "  padded  ", start_date=dt.datetime(2021, 5, 6, 7, 8, 9, 123456)),
        product(2, "lower\t", cost=None),
        product(3, "Ñora, \"quoted\"", markup=""),
        product(3, "Ñora, \"quoted\"", markup=""),
        product(4, None, start_date=None),
    ]
    df = products_df(spark, rows)
    path = os.path.join(tmp_dir, "avro")
    write_avro(df, path)
    back = read_avro(spark, path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    try:
        write_avro(df, path)
    except Exception:
        pass
    else:
        raise AssertionError("writing over an existing folder must fail by default")


def test_price_list_lines_and_typed_table(spark, tmp_dir):
    df = spark.createDataFrame(
        [(1, "a, b   ", "1.50", 12345678.9), (2, "", None, None), (3, 'say "hi"', "n/a", 0.0001)],
        "product_id long, description string, cost string, gross_price double",
    )
    path = os.path.join(tmp_dir, "price-list")
    write_csv(df, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ['1,"a, b",1.50,1.23456789E7', '2,"",,', '3,"say \\"hi\\"",n/a,1.0E-4']
    from pricewright.sources.formats import csv_lines

    assert sorted(r.line for r in csv_lines(df).collect()) == lines
    table = typed_price_list(declare_csv_table(spark, "price_list_test", PRICE_LIST_TABLE_COLUMNS, path))
    got = {r.product_id: r for r in table.collect()}
    assert got[1].description == "a, b" and abs(got[1].cost - 1.5) < 1e-6 and got[1].gross_price == 12345679.0
    assert got[2].description is None and got[2].cost is None and got[2].gross_price is None
    assert got[3].description == 'say "hi"' and got[3].cost is None
    docs = {r.product_id: r for r in priced_documents(table).collect()}
    assert docs[2].description is None


def test_index_upserts_by_id_and_deletes(spark, tmp_dir):
    df = products_df(spark, [product(1, "a", cost="5"), product(1, "a", cost="5"), product(2, "b", cost="x")])
    index = DocumentIndex(spark, os.path.join(tmp_dir, "index"), RAW_DOCUMENT, "id")
    index.upsert(raw_documents(df))
    index.upsert(raw_documents(df))
    docs = {r.id: r for r in index.documents().collect()}
    assert set(docs) == {1, 2} and docs[1].cost == 5.0 and docs[2].cost is None
    changed = products_df(spark, [product(2, "b", cost="7")])
    gone = spark.createDataFrame([(1,)], "id long")
    index.apply(raw_documents(changed), gone)
    docs = {r.id: r.cost for r in index.documents().collect()}
    assert docs == {2: 7.0}
    actions = [r.value for r in bulk_actions(index.documents(), "id").collect()]
    assert actions[0] == '{"index":{"_id":"2"}}'
    index.compact()
    index.upsert(raw_documents(products_df(spark, [product(3, "c", cost="1")])))
    assert {r.id: r.cost for r in index.documents().collect()} == {2: 7.0, 3: 1.0}


def test_landing_an_empty_catalogue(spark, tmp_dir):
    from pricewright.plans.file_queries import land_catalogue
    from pricewright.schemas import INGESTED_PRODUCT, LANDED_PRODUCT

    empty = spark.createDataFrame([], LANDED_PRODUCT)
    path = os.path.join(tmp_dir, "landing")
    land_catalogue(empty, path, num_ranges=3)
    assert read_avro(spark, path, INGESTED_PRODUCT).count() == 0


def test_landing_does_not_depend_on_the_number_of_ranges(spark, tmp_dir):
    from collections import Counter

    from pricewright.plans.file_queries import land_catalogue

    rows = [product(i % 7, f"n{i}", start_date=dt.datetime(2021, 1, 1, 0, 0, 0, 1000 * i)) for i in range(40)]
    rows.append(product(99, "none", start_date=None))
    df = products_df(spark, rows)
    bags = []
    for ranges in (1, 5):
        path = os.path.join(tmp_dir, f"landing-{ranges}")
        land_catalogue(df, path, num_ranges=ranges)
        bags.append(Counter(tuple(r) for r in read_avro(spark, path).collect()))
    assert bags[0] == bags[1]
    ms = {r.name: r.start_date_ms for r in read_avro(spark, os.path.join(tmp_dir, "landing-1")).collect()}
    assert ms["none"] is None and ms["n3"] == int(dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000) + 3


def test_bulk_entries_round_trip_to_documents(spark, tmp_dir):
    import json

    from pricewright.sources.search_index import bulk_entries

    df = products_df(spark, [product(1, "a, \"b\"", cost="5", markup="x"), product(2, "c", cost="1e2", markup="2")])
    docs = raw_documents(df)
    entries = {r.id: r.entry for r in bulk_entries(docs, "id").collect()}
    for doc in docs.collect():
        action, source = entries[doc.id].split("\n")
        assert json.loads(action) == {"index": {"_id": str(doc.id)}}
        parsed = json.loads(source)
        assert parsed["id"] == doc.id and parsed["description"] == doc.description
        assert parsed.get("markup") == (None if doc.markup is None else doc.markup)
        assert abs(parsed["cost"] - doc.cost) < 1e-3


def test_applying_the_change_feed_twice_leaves_the_index_unchanged(spark, data_dir, tmp_dir):
    from collections import Counter

    from pricewright.plans.change_queries import index_changes
    from pricewright.sources.tables import read_table

    tables = os.path.join(data_dir, "sf0.001")
    products = read_table(spark, tables, "products")
    feed = read_table(spark, tables, "product_changes")
    index = DocumentIndex(spark, os.path.join(tmp_dir, "index"), RAW_DOCUMENT, "id")
    index.upsert(raw_documents(products))
    index_changes(index, products, feed)
    once = Counter(tuple(r) for r in index.documents().collect())
    index_changes(index, products, feed)
    assert Counter(tuple(r) for r in index.documents().collect()) == once


def _trim(text):
    # the CSV writer trims control characters and blanks (code points up to U+0020) at both ends
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 32:
        start += 1
    while end > start and ord(text[end - 1]) <= 32:
        end -= 1
    return text[start:end]


def _fields(line):
    """Split one CSV line into (text, quoted) pairs: quotes with backslash escapes."""
    fields, i = [], 0
    while True:
        if i < len(line) and line[i] == '"':
            i += 1
            text = []
            while line[i] != '"':
                if line[i] == "\\":
                    i += 1
                text.append(line[i])
                i += 1
            i += 1
            fields.append(("".join(text), True))
        else:
            j = line.find(",", i)
            j = len(line) if j < 0 else j
            fields.append((line[i:j], False))
            i = j
        if i >= len(line):
            return fields
        i += 1


def test_price_list_lines_match_the_clean_rows(spark, data_dir):
    from collections import Counter

    from pricewright.operators import pricing, validation
    from pricewright.plans.file_queries import price_list_csv
    from pricewright.sources.tables import read_table

    tables = os.path.join(data_dir, "odd")
    lines = [r.line for r in price_list_csv(spark, tables).collect()]
    expected = Counter()
    clean = validation.clean_products(read_table(spark, tables, "products"))
    for r in pricing.price_list(clean).collect():
        expected[(
            str(r.product_id),
            None if r.description is None else _trim(r.description),
            None if r.cost is None else _trim(r.cost),
            r.gross_price,
        )] += 1
    got = Counter()
    for line in lines:
        fields = _fields(line)
        assert len(fields) == 4, line
        (pid, _), (description, dq), (cost, cq), (gross, _) = fields
        got[(
            pid,
            description if description or dq else None,
            cost if cost or cq else None,
            float(gross) if gross else None,
        )] += 1
    assert got == expected


def test_a_line_break_stays_inside_its_row(spark):
    from pricewright.sources.formats import csv_lines

    df = spark.createDataFrame([(4, "two\nlines ", " 5\t", 1.0)], "product_id long, description string, cost string, gross_price double")
    assert [r.line for r in csv_lines(df).collect()] == ['4,"two\nlines",5,1.0']


def test_typed_price_table_keeps_a_quoted_line_break(spark, tmp_dir):
    df = spark.createDataFrame([(4, "two\nlines", "5", 1.0), (5, "plain", "6", 2.0)], "product_id long, description string, cost string, gross_price double")
    path = os.path.join(tmp_dir, "price-list")
    write_csv(df, path)
    table = declare_csv_table(spark, "price_list_lines_test", PRICE_LIST_TABLE_COLUMNS, path)
    got = {r.product_id: r.description for r in table.collect()}
    assert got == {4: "two\nlines", 5: "plain"}
