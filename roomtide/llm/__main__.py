"""CLI entry point for the corpus jobs: ``python -m roomtide.llm --help``."""

from roomtide.cli import main
from roomtide.llm.chat import format_chats
from roomtide.llm.decontamination import find_benchmark_leaks
from roomtide.llm.exact_dedup import find_exact_duplicates
from roomtide.llm.jaccard_join import find_near_duplicates
from roomtide.llm.language_id import identify_languages
from roomtide.llm.packing import pack_documents
from roomtide.llm.suffix_dedup import find_repeated_passages
from roomtide.llm.token_counts import count_tokens
from roomtide.llm.token_output import export_token_ids
from roomtide.llm.toxicity import score_toxicity

COMMANDS = {
    "Filtering": (identify_languages, score_toxicity, find_benchmark_leaks),
    "Duplicates": (find_exact_duplicates, find_near_duplicates, find_repeated_passages),
    "Training input": (format_chats, export_token_ids, pack_documents, count_tokens),
}

if __name__ == "__main__":
    main(commands=COMMANDS)
