import pytest
from tokenizers import Tokenizer

from pulsegrid.llm.queries import tokenizer_file
from pulsegrid.llm.tokens import ChunkEncoder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    texts = ["Two  words\nand a line ", None, "", " x", "Two  words\nand a line "]
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = ChunkEncoder(file.read())
    plain = Tokenizer.from_file(tokenizer_file(name))
    want = [plain.encode(x or "", add_special_tokens=False).ids for x in texts]
    for _ in range(2):
        ids, offsets = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
        assert encoder.lengths(texts).tolist() == [len(x) for x in want]
