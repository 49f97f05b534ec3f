"""The stages of a corpus run one after the other, on a small worked example."""

from __future__ import annotations

import os

from tiktoken import Encoding

from tidemark.llm import exact_dedup, language, packing, pseudonyms, simhash
from tidemark.llm.ranks import SPLIT_PATTERN, read_ranks


def test_a_corpus_from_raw_documents_to_ids(spark):
    # invented documents; the address is made up
    long = "the river ran under the old stone bridge and the light of the harbour fell on green paper boats " * 3
    rows = [(1, long, "en"), (2, long.upper(), None), (3, long + "tonight", "en"), (4, None, "en"), (5, "12 34", "en"),
            (6, "write to ann.lee7@example.com about the boats", "en"), (7, "der fluss und die alte brücke im hafen", "de"),
            (7, "der fluss und die alte brücke im hafen", "de")] + [(i, "seven boats", "en") for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    spoken = language.keep_languages(docs)
    single = exact_dedup.drop_exact_copies(spark, spoken)
    assert sorted(r.doc_id for r in single.collect()) == [2, 3, 6, 7, 59]
    kept = simhash.drop_near_copies(spark, single, shingle=3, max_bits=3)
    private = pseudonyms.pseudonymise_texts(kept, pseudonyms.permutation_key())
    assert private.columns == docs.columns and {r.lang for r in private.collect()} == {"en", "de"}
    texts = {r.doc_id: r.text for r in pseudonyms.pseudonymise_texts(kept, "fixed").collect()}
    assert "ann.lee7" not in texts[6] and texts[6].endswith("@example.com about the boats")

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    fixed = pseudonyms.pseudonymise_texts(kept, "fixed")
    pieces = packing.pack(spark, fixed, ranks, length=16).collect()
    coder = Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    for doc_id, text in texts.items():
        ids = [i for r in sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.start) for i in r.ids]
        assert ids.pop() == 0 and coder.decode(ids) == text
