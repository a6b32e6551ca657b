"""Plain words are encoded whole, without a search for places to cut them."""

from __future__ import annotations

from types import SimpleNamespace

from tickcast.llm import tokens


def test_plain_words_are_not_searched_for_cuts(monkeypatch):
    table, split, searched = tokens.WordTable(tokens.tokenizer_path("byte_bpe_50k.json")), tokens._PARTS.split, []
    monkeypatch.setattr(tokens, "_PARTS", SimpleNamespace(split=lambda word: searched.append(word) or split(word)))
    text = "One two, three\nfour Größe 5x"
    numbers = table.numbers(text)
    table.learn()
    assert searched == [" two,", " three\nfour", " 5x"]
    assert table.encoded(numbers, 2).tolist() == [*table.tokenizer.encode(text, add_special_tokens=False).ids, 2]
