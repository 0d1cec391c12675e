"""Command-line entry point for the corpus queries: ``python -m caudal.llm QUERY --data FOLDER``."""

from caudal.cli import main
from caudal.llm import queries

main(
    jobs=[
        queries.quality_verdicts,
        queries.boilerplate_free_pages,
        queries.boilerplate_free_texts,
        queries.near_duplicate_classes,
        queries.document_fingerprints,
        queries.url_verdicts,
        queries.language_model_scores,
        queries.source_mix,
        queries.token_counts,
        queries.packed_pieces,
        queries.chat_samples,
        queries.spelling_variants,
        queries.hard_negatives,
        queries.semantic_duplicate_classes,
        queries.semantic_duplicate_recall,
    ]
)
