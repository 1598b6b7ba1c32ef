"""Operations on training text: filtering, deduplication, fingerprints, formatting and packing."""
