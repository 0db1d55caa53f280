import zlib
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from orderlens.llm import jobs
from orderlens.llm.tokens import encoder


def test_from_documents_to_token_sequences(spark, docs, tmp_path):
    # Prose passes the quality rules when there is enough of it.
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    folder, left = str(tmp_path), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns, name
        left.write.parquet(str(tmp_path / name))
        left = spark.read.parquet(str(tmp_path / name))
    texts = [(r.doc_id, r.text) for r in left.collect()]
    ids = {t: np.frombuffer(x, "<u4").tolist() + [jobs.END_ID]
           for (_, t), x in zip(texts, encoder(jobs.tokenizer_file()).encode([t for _, t in texts]))}

    rows = corpus_pipeline.STAGES[-1][1](spark, left, folder).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, np.frombuffer(r.ids, "<u4").tolist()))
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    packed = [[i for _, piece in sorted(s) for i in piece] for _, s in sorted(sequences.items())]
    assert len(texts) > 10 and all(len(s) == 4096 for s in packed[:-1])
    assert Counter(i for s in packed for i in s) == Counter(i for _, t in texts for i in ids[t])
    copies = Counter(i for i, _ in texts)
    for doc_id, text in texts:
        if copies[doc_id] == 1:
            assert [i for _, piece in sorted(documents[doc_id]) for i in piece] == ids[text]


def test_run_stores_every_stage(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {"sequence_id", "offset", "ids"} <= set(corpus_pipeline.run(spark, str(tmp_path)).columns)
