"""Tests for encoding and decoding trigger messages. The malformed messages are synthetic."""

import base64
import json
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.functions.times import timestamp_literal
from adtally.operators import triggers
from adtally.schemas import ID, ID_TYPE, REQUESTS, TRIGGER_BATCHES
from tests.builders import NOW, batch, encoded, make_df, make_message, make_requests

VALID_JSON = '{"processing_id_type":"li_code","processing_id":"LI-1"}'
DEEPLY_NESTED_JSON = '[{"]":' * 30_000 + "1" + "}]" * 30_000
DECODED = ("li_code", "LI-1", None)
UNDECODABLE = (None, None, "undecodable")
BAD_FIELD = (None, None, "bad_field")


def encode_with_member(member):
    return encoded(f"{VALID_JSON[:-1]},{member}}}")


CASES = {
    encoded(VALID_JSON): DECODED,
    encoded(f" \n{VALID_JSON}\t"): DECODED,
    " \r\n".join(encoded(VALID_JSON)): DECODED,
    encoded(
        VALID_JSON.replace("-", "\\u002d").replace("_type", "\\u005ftype")
    ): DECODED,
    encode_with_member(
        '"value":{"processing_id":[1,{"a":1,"a":2}]},"corrupt":"\\"", " processing_id":1'
    ): DECODED,
    encode_with_member(f'"{"k" * 20_000}":"{"v" * 200_000}"'): DECODED,
    encode_with_member(f'"{"k" * 50_001}":1'): DECODED,
    encode_with_member(f'"n":{"9" * 5000}'): DECODED,
    encode_with_member(f'"deep":{"[" * 1001}{"]" * 1001}'): DECODED,
    encode_with_member(f'"deep":{DEEPLY_NESTED_JSON}'): DECODED,
    encode_with_member(f'"deep":{DEEPLY_NESTED_JSON.replace("1", "01")}'): UNDECODABLE,
    encode_with_member(f'"deep":{DEEPLY_NESTED_JSON[:-1]}'): UNDECODABLE,
    encode_with_member(f'"processing_id":{DEEPLY_NESTED_JSON}'): BAD_FIELD,
    encode_with_member('"processing_id":" é😀"'): ("li_code", " é😀", None),
    encode_with_member('"processing_id":""'): ("li_code", "", None),
    make_message("import_id", "007"): ("import_id", "007", None),
    encode_with_member('"processing_id":1'): BAD_FIELD,
    encode_with_member('"processing_id":null'): BAD_FIELD,
    encode_with_member('"processing_id":{"a":1,"a":2}'): BAD_FIELD,
    encode_with_member('"processing_id_type":["li_code"]'): BAD_FIELD,
    encoded(VALID_JSON.upper()): BAD_FIELD,
    encoded("{}"): BAD_FIELD,
    make_message("LI_CODE", "LI-1"): (None, None, "unknown_type"),
    **{
        make_message("import_id", text): (None, None, "bad_import_id")
        for text in ("", "7\n", " 7", "-7", "٧", "1" * 19)
    },
    **dict.fromkeys(
        [
            None,
            "",
            VALID_JSON,
            encoded(VALID_JSON).rstrip("="),
            encoded(VALID_JSON) + "====",
            "A===",
            "=AAA",
        ],
        UNDECODABLE,
    ),
    encoded(VALID_JSON.encode().replace(b"LI", b"\xe9")): UNDECODABLE,
    encode_with_member('"n":NaN'): UNDECODABLE,
    encode_with_member(""): UNDECODABLE,
    **{
        encoded(text): UNDECODABLE
        for text in (
            "null",
            "7",
            '"a"',
            f"[{VALID_JSON}]",
            VALID_JSON[:-1],
            VALID_JSON.replace('"', "'"),
        )
    },
    **{
        encoded(VALID_JSON + suffix): UNDECODABLE
        for suffix in (
            "x",
            VALID_JSON,
            "]",
            "}",
            "]}",
            ",",
            ",{}",
            ",{}]",
            ',"a":1',
            ",[",
        )
    },
}


def decode(spark, messages):
    decoded_df = triggers.decode(make_df(spark, TRIGGER_BATCHES, [batch(1, *messages)]))
    return [
        (row[ID_TYPE], row[ID], row.error)
        for row in decoded_df.orderBy("pos").collect()
    ]


def test_decodes_valid_and_malformed_messages(spark):
    assert dict(zip(CASES, decode(spark, CASES), strict=True)) == CASES


def decode_by_hand(text):
    try:
        payload = json.loads(text)
    except ValueError:
        return UNDECODABLE
    if not isinstance(payload, dict):
        return UNDECODABLE
    id_type = payload.get(ID_TYPE)
    value = payload.get(ID)
    if not (isinstance(id_type, str) and isinstance(value, str)):
        return BAD_FIELD
    return (
        (id_type, value, None) if id_type == "li_code" else (None, None, "unknown_type")
    )


def test_decoder_matches_strict_parser_on_mutated_json(spark):
    tokens = ["", *'{}[]",:\\ \t0x', "null", '"a":', "},{", "/**/"]
    mutations = product(range(len(VALID_JSON) + 1), (0, 1, 6), tokens)
    payloads = [
        VALID_JSON[:offset] + token + VALID_JSON[offset + n_deleted :]
        for offset, n_deleted, token in mutations
    ]
    assert decode(spark, map(encoded, payloads)) == list(map(decode_by_hand, payloads))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=30, max_size=30))
def test_encode_decode_round_trip_preserves_ids(spark, ids):
    ids = [*ids, '"\\/\x00\x1f\x7f\n 😀', "x" * 500]
    pairs = [("flight_id", value) for value in ids]
    messages_df = triggers.encode(
        triggers.validate(make_df(spark, REQUESTS, make_requests(*pairs)))
    )
    decoded_rows = (
        triggers.decode(triggers.pack_batches(messages_df, timestamp_literal(NOW)))
        .orderBy("seq")
        .collect()
    )

    assert [(row[ID_TYPE], row[ID]) for row in decoded_rows] == pairs
    for row in decoded_rows:
        compact_json = json.dumps(
            {ID_TYPE: "flight_id", ID: row[ID]},
            separators=(",", ":"),
            ensure_ascii=False,
        )
        upper_hex_json = re.sub(
            r"\\(?:u(....)|.)",
            lambda match: f"\\u{match[1].upper()}" if match[1] else match[0],
            compact_json,
        )
        assert base64.b64decode(row.data, validate=True).decode() == upper_hex_json


def test_seq_preserves_order_for_boundary_batch_ids(spark):
    batch_ids = [-(2**63), -1, 0, 2**63 - 1]
    decoded_df = triggers.decode(
        make_df(
            spark,
            TRIGGER_BATCHES,
            [batch(batch_id, None, None) for batch_id in batch_ids],
        )
    )
    sorted_positions = [
        (row.batch_id, row.pos) for row in decoded_df.orderBy("seq").collect()
    ]
    assert sorted_positions == [
        (batch_id, pos) for batch_id in batch_ids for pos in (0, 1)
    ]
