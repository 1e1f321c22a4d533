"""Training-corpus preparation: quality, deduplication, decontamination, mixing and output."""
