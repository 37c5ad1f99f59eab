"""Storage layer: tables with atomic commits, and the directory layout of the lake."""
