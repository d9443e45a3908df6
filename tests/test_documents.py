"""The XML reader against Python's own parser. The broken documents are made up for the tests."""

import random
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col

from gatebook.functions.documents import (
    EventField,
    extract_event_fields,
    may_be_event,
    target_file_name,
)
from gatebook.operators import triage
from tests.builders import (
    at,
    column,
    databases,
    failure_xml,
    create_df,
    login_xml,
    raw_events,
)

FIELDS = [
    EventField("action", "client_hostname"),
    EventField("action", "username"),
    EventField("data", "is_dac"),
    EventField("data", "message"),
    EventField("data", "destination", element="text"),
]
UNREADABLE = None
NO_EVENT = [None] * (2 + len(FIELDS))


def evaluate(spark, column_fn, documents):
    df = create_df(spark, "document string", [(document,) for document in documents])
    return [value for (value,) in df.select(column_fn(col("document"))).collect()]


def read(spark, documents):
    return evaluate(
        spark, lambda document: extract_event_fields(document, FIELDS), documents
    )


def read_with_python(document):
    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return UNREADABLE
    if root.tag != "event":
        return NO_EVENT
    nodes = [root.find(f"{f.child}[@name='{f.name}']/{f.element}") for f in FIELDS]
    return [root.get("name"), root.get("timestamp"), *map(content_of, nodes)]


def content_of(node):
    return None if node is None else "".join(node.itertext())


def event_xml_with_host(*contents):
    children = "".join(
        f'<action name="client_hostname">{content}</action>' for content in contents
    )
    return f'<event name="login">{children}</event>'


HOST_CASES = [
    (event_xml_with_host("<value>a</value>"), "a"),
    (event_xml_with_host("<value></value>"), ""),
    (event_xml_with_host("<value/>"), ""),
    (event_xml_with_host("<value>  a  </value>"), "  a  "),
    (event_xml_with_host("<value> </value>"), " "),
    (event_xml_with_host("<value>a\tb\nc</value>"), "a\tb\nc"),
    (event_xml_with_host("<value>null</value>"), "null"),
    (event_xml_with_host("<value>$1 \\1 📈</value>"), "$1 \\1 📈"),
    (event_xml_with_host("<value>&amp;lt; &lt;&gt;&quot;&apos;</value>"), "&lt; <>\"'"),
    (event_xml_with_host("<value>&#233;&#x1F4C8;</value>"), "é📈"),
    (event_xml_with_host("<value>a<![CDATA[ <b>&amp; ]]>c</value>"), "a <b>&amp; c"),
    (event_xml_with_host("<value><![CDATA[ </value>é ]]></value>"), " </value>é "),
    (event_xml_with_host("<value><![CDATA[&amp;]]></value>"), "&amp;"),
    (event_xml_with_host("<value><![CDATA[a]]]]></value>"), "a]]"),
    (event_xml_with_host("<value><![CDATA[]]></value>", "<value>second</value>"), ""),
    (
        event_xml_with_host(
            "<value>first</value>", "<value><![CDATA[second]]></value>"
        ),
        "first",
    ),
    (event_xml_with_host('<type name="text"/><value>a</value>'), "a"),
    (event_xml_with_host("\n  <value>a</value>\n  <text>b</text>\n"), "a"),
    (event_xml_with_host("<value>first</value>", "<value>second</value>"), "first"),
    (event_xml_with_host("<value/>", "<value>second</value>"), ""),
    (event_xml_with_host("", "<value>second</value>"), "second"),
    (event_xml_with_host("<value>first</value><value>second</value>"), "first"),
    (event_xml_with_host(f"<value>{'a&amp;' * 50_000}</value>"), "a&" * 50_000),
    (event_xml_with_host(*["<value>many</value>"] * 5_000), "many"),
    (event_xml_with_host("<value>a<b>x</b>c</value>"), "axc"),
    (event_xml_with_host("<value>a<value>x</value>&lt;c&gt;</value>"), "ax<c>"),
    (event_xml_with_host("<Value>fake</Value><value>real</value>"), "real"),
    (
        event_xml_with_host("<value>a</value>", "<value>b</value>").replace(
            "action", "ACTION", 2
        ),
        "b",
    ),
    (
        event_xml_with_host("<value>a</value>", "<value>b</value>").replace(
            "n name", "n Name", 1
        ),
        "b",
    ),
    (event_xml_with_host("<valuE>a</valuE>"), None),
    (event_xml_with_host("<text>a</text>"), None),
    (event_xml_with_host(""), None),
    (event_xml_with_host(), None),
    (
        '<event name="login"><data name="client_hostname"><value>a</value></data></event>',
        None,
    ),
    (
        '<event name="login"><action name="Client_Hostname"><value>a</value></action></event>',
        None,
    ),
    (
        '<event name="login"><action name="client_hostname2"><value>a</value></action></event>',
        None,
    ),
]


@pytest.mark.parametrize(
    "prolog",
    [
        "",
        '<?xml version="1.0"?><!-- takes the general parser -->',
        "\ufeff",
        "<!DOCTYPE event>",
        '\ufeff<?xml version="1.0"?> <!DOCTYPE event SYSTEM "missing.dtd" [<!ENTITY a "]>">]> ',
    ],
)
def test_field_values(spark, prolog):
    parsed = read(spark, [prolog + document for document, _ in HOST_CASES])
    assert [values[2] for values in parsed] == [host for _, host in HOST_CASES]


def test_malformed_documents_parse_to_null(spark):
    valid_xml = login_xml(at(1))
    malformed = [
        None,
        "",
        " ",
        "text",
        valid_xml[:-1],
        valid_xml + "junk",
        "<!DOCTYPE event><!DOCTYPE event>" + valid_xml,
        '<!DOCTYPE event [<!ENTITY a SYSTEM "secret.txt">]>'
        + event_xml_with_host("<Value>&a;</Value>"),
        valid_xml + valid_xml,
        valid_xml + "<more/>",
        '<event name="login"/><event name="login"/>',
        '<event name="a" name="b"></event>',
        *[
            event_xml_with_host(f"<value>{text}</value>")
            for text in ("&", "&nbsp;", "]]>", "\x01", "\uffff")
        ],
    ]
    assert read(spark, malformed) == [UNREADABLE] * len(malformed)


def test_non_event_roots_parse_to_null_fields(spark):
    documents = ['<events name="login"></events>', '<other name="login"/>']
    assert read(spark, documents) == [NO_EVENT] * 2


def make_corrupted_copies(originals, count):
    rng = random.Random(1)
    fragments = [
        "",
        " ",
        "\n",
        "\r",
        "<",
        ">",
        "&",
        "/",
        '"',
        "é",
        "&lt;",
        "<value/>",
        "<!--x-->",
    ]

    def corrupt(document):
        start = rng.randrange(len(document))
        return (
            document[:start]
            + rng.choice(fragments)
            + document[start + rng.choice([0, 0, 1, 7]) :]
        )

    return [corrupt(rng.choice(originals)) for _ in range(count)]


def test_parser_matches_elementtree_on_fuzzed_documents(spark):
    cdata_xml = login_xml(at(1)).replace("host-1", "<![CDATA[host <1>]]>")
    originals = [
        login_xml(at(1), client_hostname="a & b"),
        failure_xml(at(1)),
        cdata_xml,
    ]
    originals.append(cdata_xml.replace(">ana<", ">a<B>n&#233;</B>a<"))
    documents = make_corrupted_copies(originals, 5_000)
    expected = [read_with_python(document) for document in documents]
    assert 500 < expected.count(UNREADABLE) < 4_500
    assert [
        d for d, a, b in zip(documents, read(spark, documents), expected) if a != b
    ] == []


def test_prefilter_drops_only_definite_event_name_mismatches(spark):
    cases = {
        '<event name="login">': True,
        '<event name="logout">': False,
        '<event name="login2">': False,
        '<event name="log&#105;n">': True,
        "<event name='login'>": True,
        '<event package="x" name="login">': True,
    }
    assert evaluate(spark, lambda d: may_be_event(d, ["login"]), cases) == list(
        cases.values()
    )


def test_prefilter_preserves_all_accepted_events(spark):
    originals = [
        login_xml(at(1)),
        login_xml(at(1), is_cached="true"),
        failure_xml(at(1)),
    ]
    raw = raw_events(spark, *make_corrupted_copies(originals, 10_000))
    triaged = triage.triage_all(raw, databases(spark))
    accepted = triaged.filter(triage.is_accepted(triage.LOGIN, triage.FAILURE))
    attempts = triage.extract_login_attempts(raw, databases(spark))
    assert column(attempts, "file_offset") == column(accepted, "file_offset") != []


def test_target_file_name(spark):
    cases = {
        '<EventFileTarget><File name="a&amp;b"/><File name="c"/></EventFileTarget>': "a&b",
        '<EventFileTarget><File/><File name=" c"/></EventFileTarget>': " c",
        '<EventFileTarget><File name="a"/>': None,
        '<CounterTarget><File name="a"/></CounterTarget>': None,
        "<EventFileTarget/>": None,
        None: None,
    }
    assert evaluate(spark, target_file_name, cases) == list(cases.values())
