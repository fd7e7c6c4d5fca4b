import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from feedsift.llm import masked_network, queries
from feedsift.llm.masked_network import Network, Tree
from feedsift.llm.pseudo_likelihood import (
    score_documents,
    compute_token_log_probabilities,
    train_masked_model,
)
from feedsift.llm.subwords import Vocabulary
from feedsift.llm.tables import read_table
from feedsift.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    extract_words,
)


def generate_word_pairs(seed, num_pairs=100):
    """Generate synthetic words where each "k" word is determined by the next word and each "v" word by the previous."""
    rng = random.Random(seed)
    return [
        f"{prefix}{pair_id}"
        for pair_id in rng.choices(range(8), k=num_pairs)
        for prefix in "kv"
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, " ".join([*generate_word_pairs(n), f"rare{n}ly"])) for n in range(600)]
    return train_masked_model(
        documents(spark, [*rows, (None, None), (1, "")], partitions=2), mask_rate=1.0
    )


@pytest.fixture
def network():
    untrained = Network(
        Tree.huffman(np.array([50.0, 1, 7, 7, 3, 20])), inputs=5, neighbours=2
    )
    return Network(
        untrained.tree,
        5,
        2,
        np.random.default_rng(0)
        .normal(0, 0.4, len(untrained.parameters))
        .astype(np.float32),
    )


def test_predictions_are_normalised(network):
    assert np.exp(
        network.log_probabilities(np.tile([3, 1], (6, 1)), np.arange(6))
    ).sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize("top_nodes", [2, 100])
def test_gradients_match_finite_differences(network, monkeypatch, top_nodes):
    monkeypatch.setattr(masked_network, "_TOP_NODES", top_nodes)
    contexts = np.array([[0, 1], [1, 1], [4, 0]])
    targets = np.array([1, 0, 3])
    layers = (network.embeddings, network.mixing, network.outputs)
    for layer, (rows, gradient) in zip(layers, network.gradients(contexts, targets)):
        for i, row in enumerate(rows):
            totals = []
            for delta in (0.01, -0.02, 0.01):
                layer[row, 2] += delta
                totals.append(network.log_probabilities(contexts, targets).sum())
            assert gradient[i, 2] == pytest.approx(
                (totals[0] - totals[1]) / 0.02, abs=2e-3
            )


def test_predicts_held_out_words_from_bidirectional_context(model):
    scores, _ = compute_token_log_probabilities(
        Words.of(pa.array([" ".join(generate_word_pairs(-7000))])), model
    )
    # Without the paired word as context, no model can do better than log(1 / 8) = -2.08.
    assert scores[0::2].mean() > -0.5 and scores[1::2].mean() > -0.5


def test_shuffled_text_and_implausible_spelling_score_lower(spark, model):
    words = generate_word_pairs(9000)
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        "rare77777ly",
        "qzxj#kvqzxj",
    ]
    scored_df = score_documents(documents(spark, list(enumerate(texts))), model)
    original, shuffled, plausible, implausible = scored_df.orderBy("doc_id").collect()
    assert original.log_perplexity + 2 < shuffled.log_perplexity
    assert plausible.log_likelihood > implausible.log_likelihood + 20


def reference_tokens(text, vocabulary):
    """Yield the token IDs of a text, encoding one word and one subword at a time."""
    subwords = [
        int(piece).to_bytes(size)
        for pieces, size in zip(vocabulary.pieces, (4, 2, 1))
        for piece in pieces
    ]
    token_ids = {
        entry: token_id for token_id, entry in enumerate([*vocabulary.words, *subwords])
    }

    def encode_piece(piece):
        middle = len(piece) // 2
        return (
            [token_ids[piece]]
            if piece in token_ids
            else encode_piece(piece[:middle]) + encode_piece(piece[middle:])
        )

    for word in extract_words(text):
        (word_hash,) = Words.of(pa.array([word])).hashes().view(np.int64)
        pieces = [bytes(chunk).ljust(4) for chunk in batched(f"{word} ".encode(), 4)]
        yield from (
            [token_ids[word_hash]]
            if word_hash in token_ids
            else sum(map(encode_piece, pieces), [])
        )


def reference_log_likelihood(text, model):
    """Compute the pseudo-log-likelihood by masking each token in turn and traversing its Huffman tree path."""
    network = model.network()
    tree = model.tree
    padding = [len(model.vocabulary.counts)] * 2
    padded = [*padding, *reference_tokens(text, model.vocabulary), *padding]
    total = 0.0
    for pos, token in enumerate(padded[2:-2], 2):
        context = np.concatenate(
            [network.embeddings[padded[pos + offset]] for offset in (-2, -1, 1, 2)]
        )
        hidden = [*[x / (1 + abs(x)) for x in context @ network.mixing][:-1], 1]
        for branch in range(tree.offsets[token], tree.offsets[token + 1]):
            total -= np.logaddexp(
                0, -tree.signs[branch] * (network.outputs[tree.nodes[branch]] @ hidden)
            )
    return total


def test_token_counts_and_log_likelihoods_match_reference(spark, model):
    texts = ["k1 v1 rare5ly\tk2 v3", "k7", "k1 v1 k2 " * 70, "né là 🙂 ab\nabc", None]
    for row in score_documents(
        documents(spark, list(enumerate(texts)), partitions=1), model
    ).collect():
        assert row.n_tokens == len(list(reference_tokens(row.text, model.vocabulary)))
        assert row.log_likelihood == pytest.approx(
            reference_log_likelihood(row.text, model), rel=1e-4
        )


def test_vocabulary_counts_tokens_across_all_texts(spark):
    texts = ["the cat the hat", "that thin the cat", "ééé"]
    vocabulary = Vocabulary.count(
        documents(spark, list(enumerate(texts))), whole_words=1, pieces_of_a_size=3
    )
    tokens = [token for text in texts for token in reference_tokens(text, vocabulary)]
    assert list(vocabulary.counts) == list(
        np.bincount(tokens, minlength=1 + 3 + 3 + 256)
    )


def test_model_is_independent_of_partitioning_and_sensitive_to_word_order(
    spark, large_sample
):
    docs_df = read_table(spark, large_sample.path, "documents")
    baseline_model, repartitioned_model = [
        train_masked_model(docs_df.repartition(n), shard_tokens=1_500_000)
        for n in (2, 32)
    ]
    assert np.allclose(
        baseline_model.parameters, repartitioned_model.parameters, atol=1e-3
    )
    texts = [extract_words(row["text"]) for row in large_sample.rows("documents")[:500]]
    original_score, shuffled_score = [
        compute_token_log_probabilities(
            Words.of(pa.array(map(" ".join, corpus))), repartitioned_model
        )[0].sum()
        for corpus in (
            texts,
            [random.Random(0).sample(words, len(words)) for words in texts],
        )
    ]
    assert original_score - shuffled_score > 0.4 * sum(map(len, texts))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "k1 v1 " * 20_000] * 2]
        )
    )
    for trained_model in (model, train_masked_model(documents(spark, []))):
        rows = score_documents(docs_df, trained_model).collect()
        assert len(rows) == 16 and all(
            row.n_tokens >= row.n_words == len(extract_words(row.text)) for row in rows
        )
        assert all(
            0 < row.log_perplexity < np.inf if row.n_tokens else row[-2:] == (0, None)
            for row in rows
        )
    assert score_documents(documents(spark, []), model).count() == 0


def test_report_assigns_higher_perplexity_to_symbol_heavy_text(spark, sample):
    scores = {
        row.doc_id: row.log_perplexity
        for row in queries.pseudo_likelihoods(spark, sample.path).collect()
    }
    noisy_scores = [
        scores[row["doc_id"]]
        for row in sample.rows("documents")
        if row["text"].count("&&&") > 3
    ]
    clean_scores = [
        scores[row["doc_id"]] for row in sample.rows("labels") if row["quality"] == 1
    ]
    assert (
        len(scores) == len(sample.rows("documents"))
        and np.greater.outer(noisy_scores, clean_scores).mean() > 0.9
    )


def test_scores_match_tree_traversal_for_all_tile_sizes():
    rng = np.random.default_rng(0)
    tree = Tree.huffman(np.arange(1.0, 151))
    network = Network(tree, 20, 4)
    network.parameters[:] = rng.normal(0, 0.5, len(network.parameters))
    targets = rng.permutation(np.repeat(np.arange(150), [*range(149), 5_000]))
    contexts = rng.integers(0, 20, (len(targets), 4))

    def score_tree_path(context, target):
        pre_activation = (
            network.embeddings[context].ravel().astype(float) @ network.mixing
        )
        hidden = np.append((pre_activation / (1 + abs(pre_activation)))[:-1], 1)
        path = slice(*tree.offsets[target : target + 2])
        return -np.logaddexp(
            0, -tree.signs[path] * (network.outputs[tree.nodes[path]] @ hidden)
        ).sum()

    assert np.allclose(
        network.log_probabilities(contexts, targets),
        list(map(score_tree_path, contexts, targets)),
        atol=1e-4,
    )
    assert len(network.log_probabilities(contexts[:0], targets[:0])) == 0
