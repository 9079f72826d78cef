import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as Library

from flowlab.llm import chat_format
from flowlab.llm.bpe import Tokenizer, encode_documents, load_tokenizer
from flowlab.llm.templates import TemplateError, compile_template, fold, parse

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_file = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")
ODD = ["", None, " ", "x" * 3000, "Hello  wörld<|endoftext|> it's ΑΣ", "don't I'LL 123 4½ 你好 🙂👍🏽 \x1c\x1f a\x85b İ ǅ ﬁ\x00z",
       "<|startoftext|><|endoftext|>", "A\tB\n\nC D'S ſ ẞ Ⅷ ²"]


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as f:
        return Tokenizer(f.read()), Library.from_file(PATH)


@needs_file
@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(codec="utf-8", max_codepoint=0x2FFF)))
def test_tokens_equal_the_library(pair, text):
    own, library = pair
    want = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text).tolist() == want
    assert own.decode(want) == library.decode(want, skip_special_tokens=False)


@needs_file
def test_characters_of_later_unicode_versions(pair):
    for text in (":\u058b", "a\u058b", "1\u0558x", "\u1c89", "x\ua7dc"):
        assert pair[0].encode(text).tolist() == pair[1].encode(text, add_special_tokens=False).ids


@needs_file
def test_documents_keep_their_columns(spark, pair):
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)] + [(1, None, None)], "doc_id long, text string, ids string")
    out = encode_documents(df, load_tokenizer(spark, PATH), ids_col="ids", decoded_col="back")
    assert out.columns == ["doc_id", "text", "ids", "back"]
    rows = out.collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        want = pair[1].encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.back) == (want, pair[1].decode(want, skip_special_tokens=False))
    assert encode_documents(df.limit(0), load_tokenizer(spark, PATH)).count() == 0


def test_templates():
    source = "{% if 'a' + 'b' == 'ab' %}x{{ 1 }}{% else %}never{% endif %}{% for m in ms %}[{{ m.t | up }}" \
             "{% if not m.t %}-{% elif m.t == \"b\" %}!{% endif %}]{% endfor %}{% generation %}é{{ gone }}{% endgeneration %}"
    render = compile_template(source, {"up": lambda x: (x or "").upper()})
    assert render(ms=[{"t": "a"}, {"t": "b"}, {}]) == ("x1[A][B!][-]é", [(12, 13)])
    assert render() == ("x1é", [(2, 3)])
    assert [p.kind for p in fold(parse("a{{ 'b' + 1 }}{% if 0 %}c{% endif %}d"), {}).parts] == ["print"]
    for bad in ("{% for x %}{% endfor %}", "{% if a %}", "{{ a( }}", "{{ 'a' b }}", "{% import os %}", "{{ a | nope }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
    assert compile_template("{{ a.__class__ }}")(a="text") == ("", [])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: b", ""]),
                          st.text(alphabet="\\#:</turn> \nab", max_size=30)), max_size=4))
def test_turns_read_back(turns):
    write = compile_template(chat_format.TURNS, {"escape": chat_format.escape})
    text, spans = write(turns=[{"role": r, "text": t} for r, t in turns])
    assert chat_format.read_turns(text) == turns
    assert [chat_format.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_conversations(spark):
    # The chat turns are made up for this test.
    rows = [(1, 1, "assistant", "Hi 🙂 </turn>"), (1, 0, "user", None), (1, 1, "assistant", "Hi 🙂 </turn>"),
            (2, None, None, "x"), (2, 0, "user", "y"), (None, 0, "user", "z" * 100_000)]
    df = spark.createDataFrame([(*r, "?") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat_format.format_conversations(df).collect()}
    assert chat_format.read_turns(got[1].formatted) == [("user", ""), *[("assistant", "Hi 🙂 </turn>")] * 2]
    assert chat_format.read_turns(got[2].formatted) == [("", "x"), ("user", "y")]
    assert [got[1].formatted[s.start:s.end] for s in got[1].loss_spans] == ["Hi 🙂 \\</turn>"] * 2
    assert len(got) == 3 and chat_format.format_conversations(df.limit(0)).count() == 0
