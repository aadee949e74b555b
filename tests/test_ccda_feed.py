"""Tests for reading, validating, loading and reloading C-CDA documents."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from tests.builders import document, make_input_df, values, make_vitals_section
from tests.expected import assert_same_rows
from wardlake.feeds import ccda_documents, ccda_tables
from wardlake.feeds.ccda_domains import DOMAINS, get_section_parts
from wardlake.plans import ccda_feed
from wardlake.sources.xml import Each, First, read_xml


def deliveries(**docs):
    return [{"file_name": name, "doc": doc} for name, doc in docs.items()]


def test_read_xml_limits_batch_size_without_dropping_documents(spark, monkeypatch):
    session = spark.newSession()
    xml_col = F.concat(
        F.lit("<r>"),
        F.repeat(F.lit("x"), 10_000 + F.col("id").cast("int") % 7),
        F.lit("</r>"),
    )
    docs_df = session.range(3000, numPartitions=1).withColumn(
        "doc", F.when(F.col("id") > 0, xml_col)
    )
    map_in_arrow = type(docs_df).mapInArrow

    def checked_map_in_arrow(df, parse, schema):
        def check_batch_size(max_bytes: int, batch: pa.RecordBatch) -> pa.RecordBatch:
            if batch.nbytes > max_bytes:
                raise ValueError(f"A batch of {batch.nbytes} bytes")
            return batch

        def parse_with_size_checks(batches):
            return (
                check_batch_size(2 * 2**20, parsed)
                for parsed in parse(
                    check_batch_size(9 * 2**20, batch) for batch in batches
                )
            )

        return map_in_arrow(df.coalesce(1), parse_with_size_checks, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", checked_map_in_arrow)
    lengths_df = read_xml(docs_df, "doc", {"text": "."}).select(
        "id", F.length("doc.content.text")
    )
    assert sorted(lengths_df.collect()) == [
        (0, None),
        *((doc_id, 10_000 + doc_id % 7) for doc_id in range(1, 3000)),
    ]


def test_xml_paths_select_first_child_and_ignore_namespaces(spark):
    xml = '<r xmlns:n="urn:n"><a/><a><b v="2"/></a><n:t> x<!-- no --><i>y</i><![CDATA[<z>]]>&amp; </n:t></r>'
    spec = {
        "first": "a/b/@v",
        "any": First(".//a/b", "@v"),
        "text": "t",
        "all": Each("a", {"v": "b/@v"}),
    }
    parsed = (
        read_xml(spark.createDataFrame([(xml,)], "doc string"), "doc", spec)
        .first()
        .doc.content
    )
    assert (parsed["first"], parsed["any"], parsed["text"]) == (None, "2", "xy<z>&")
    assert [item.v for item in parsed["all"]] == [None, "2"]


def test_validation_classifies_invalid_documents(spark):
    # Synthetic documents, deliberately corrupted for this test.
    billion_laughs_entities = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(9)
    )
    docs = deliveries(
        good=document(make_vitals_section("1")),
        null=None,
        blank=" \n",
        cut=document(make_vitals_section("1"))[:-5],
        unread_part=document(make_vitals_section("1") + "<note>a & b</note>"),
        bomb=f'<!DOCTYPE d [<!ENTITY e0 "ha">{billion_laughs_entities}]><ClinicalDocument>&e9;</ClinicalDocument>',
        outside='<!DOCTYPE d [<!ENTITY e SYSTEM "file:///etc/hostname">]><ClinicalDocument>&e;</ClinicalDocument>',
        not_utf8="replaced below",
        letter="<Letter/>",
        bare=document(),
    )
    latin1_doc = F.lit("<ClinicalDocument>é</ClinicalDocument>".encode("latin-1")).cast(
        "string"
    )
    doc_col = F.when(F.col("file_name") == "not_utf8", latin1_doc).otherwise(
        F.col("doc")
    )
    validated_df = ccda_documents.validate_documents(
        make_input_df(spark, "ccda_docs", docs).withColumn("doc", doc_col)
    )
    assert dict(values(validated_df, "file_name", "problem")) == {
        "good": None,
        **dict.fromkeys(["null", "blank"], "empty"),
        **dict.fromkeys(
            ["cut", "unread_part", "bomb", "outside", "not_utf8"], "malformed"
        ),
        "letter": "wrong_root",
        "bare": "no_sections",
    }
    assert values(validated_df.filter("status != strict_status"), "file_name") == [
        "bare"
    ]


def test_extracts_deeply_nested_statements(run_over):
    nested_xml = (
        "<observation><entryRelationship>" * 1500
        + "</entryRelationship></observation>" * 1500
    )
    run = run_over(
        ccda_docs=deliveries(
            deep=document(f"<title>Results</title><entry>{nested_xml}</entry>")
        )
    )
    assert ccda_feed.get_domain_table(run, "results").count() == 1500


def test_section_falls_back_from_entries_to_table_to_list(run_over):
    entry_xml = '<entry><act><code displayName="Coded"/></act></entry>'
    table_xml = (
        "<table><tr><td>Activity</td><td> CODE </td></tr>"
        "<tr><td>In a <b>table</b></td><td>http://terms.example 42</td></tr></table>"
    )
    list_xml = "<list><item>In a list</item></list>"
    contents = (
        f"<text>{table_xml}</text>{entry_xml}",
        f"<text>{list_xml}{table_xml}</text>",
        f"<text>{list_xml}</text>",
    )
    run = run_over(
        ccda_docs=deliveries(
            a=document(*(f"<title>Plan</title>{content}" for content in contents))
        )
    )
    assert values(
        ccda_feed.get_domain_table(run, "plan_of_care"),
        "description",
        "code_system",
        "code",
    ) == [
        ("Coded", "", ""),
        ("In a list", "", ""),
        ("In a table", "http://terms.example", "42"),
    ]


def test_reload_replaces_rows_only_for_redelivered_files(run_over, store):
    initial_docs = deliveries(
        **dict.fromkeys(
            ["changed", "emptied", "broken", "untouched"],
            document(make_vitals_section("old")),
        )
    )
    redelivered_docs = deliveries(
        changed=document(make_vitals_section("new", "new")),
        emptied=document(),
        broken="<",
    )
    redelivered_docs = [
        {**row, "load_ts": datetime(2024, 7, 1)} for row in redelivered_docs
    ]
    for docs in (initial_docs, redelivered_docs, redelivered_docs):
        ccda_feed.load_ccda(run_over(ccda_docs=docs))

    stored_vitals = values(store.read("silver/ccda_vitals"), "file_name", "code")
    assert stored_vitals == [
        ("changed", "new"),
        ("changed", "new"),
        ("untouched", "old"),
    ]
    assert values(store.read("silver/ccda_demographics"), "file_name") == [
        "changed",
        "emptied",
        "untouched",
    ]
    assert values(store.read("silver/ccda_silver_load"), "count_vitals") == [0, 0, 1, 2]
    assert store.read("silver/ccda_attempts").count() == 4 + 3 + 3
    summary_df = store.read("silver/ccda_load_summary")
    assert values(summary_df, "files_processed", "files_failed", "rows_vitals") == [
        (2, 1, 2)
    ]


def test_stale_delivery_is_logged_but_not_applied(run_over, store):
    for month in (6, 1):
        (delivery,) = deliveries(a=document(make_vitals_section(f"month {month}")))
        ccda_feed.load_ccda(
            run_over(ccda_docs=[{**delivery, "load_ts": datetime(2024, month, 1)}])
        )
    assert values(store.read("silver/ccda_vitals"), "code") == ["month 6"]
    assert values(store.read("silver/ccda_silver_load"), "load_ts") == [
        datetime(2024, 6, 1)
    ]
    assert store.read("silver/ccda_attempts").count() == 2


def test_section_parts_are_parsed_only_for_requested_domains(spark):
    docs_df = make_input_df(
        spark,
        "ccda_docs",
        deliveries(
            a=document("<title>Results</title><observation/>", make_vitals_section("v"))
        ),
    )
    sections = (
        ccda_documents.parse_documents(docs_df, get_section_parts([DOMAINS["vitals"]]))
        .first()
        .sections
    )
    assert [section.observations is None for section in sections] == [True, False]


def test_stored_domain_tables_match_expected_statements(
    run_over, store, awkward_rows, awkward_expected
):
    ccda_feed.load_ccda(run_over(**awkward_rows))
    stored_df = ccda_tables.union_domain_tables(
        [store.read(table.path) for table in ccda_feed.LOADED_TABLES]
    )
    assert_same_rows(stored_df, awkward_expected.table("ccda_statements"))
