"""Tests for the stemmer, using words that exercise each published rule."""

import pyarrow as pa
import pytest

from textscreen.functions.stemming import stem, stem_batch

STEMS_BY_RULE = {
    "short words": "is:is by:by as:as",
    "exceptions": "skies:sky dying:die early:earli news:news bias:bias only:onli",
    "plurals": "caresses:caress ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi this:this us:us",
    "finished words": "innings:inning proceed:proceed herrings:herring succeeds:succeed",
    "eed": "agreed:agre feed:feed bleeding:bleed guaranteed:guarante",
    "ed and ing": "luxuriated:luxuri hopping:hop hoping:hope sing:sing falling:fall sized:size",
    "short words regain e": "owed:owe filing:file failing:fail boxed:box troubled:troubl",
    "final y": "cry:cri say:say happy:happi enjoying:enjoy yearly:year sayings:say",
    "special prefixes": "generously:generous communism:communism arsenic:arsenic general:general",
    "step 2": "conditional:condit valency:valenc digitizer:digit operator:oper analogy:analog "
    "hopefulness:hope sensibility:sensibl needlessly:needless knightly:knight fluently:fluentli",
    "step 3": "triplicate:triplic formative:format formalize:formal electrical:electr "
    "goodness:good demonstrative:demonstr",
    "step 4": "revival:reviv allowance:allow replacement:replac adoption:adopt opinion:opinion "
    "consignment:consign agreement:agreement homologous:homolog",
    "step 5": "probate:probat rate:rate cease:ceas controlled:control roll:roll knives:knive",
    "other scripts": "вельмой:вельмой it’s:it’ αβs:αβs b12s:b12s",
}


@pytest.mark.parametrize("rule", STEMS_BY_RULE)
def test_stemming_rule(rule):
    expected = dict(pair.split(":") for pair in STEMS_BY_RULE[rule].split())
    assert {word: stem(word) for word in expected} == expected


def test_stem_batch_ignores_trailing_buffer_bytes():
    _, offsets = pa.array([0, len("studies ")], pa.int32()).buffers()
    texts = pa.StringArray.from_buffers(
        1, offsets, pa.py_buffer(b"studies \xff\xff\xff\xff")
    )
    assert stem_batch(texts, ()).to_pylist() == ["studi"]
