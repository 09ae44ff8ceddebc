"""Operations on text corpora: extraction, cleaning, de-duplication, mixing and tokenization."""
