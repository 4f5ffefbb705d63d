"""I/O utilities for reading tables, publishing results, managing scratch space and accessing databases."""
