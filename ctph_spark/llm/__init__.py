"""Operations of a text-corpus pipeline: sharding, mixing, language, duplicates, tokens, search."""
