"""Readers and writers: table directories, listing archives, JSON records, cell stores."""
