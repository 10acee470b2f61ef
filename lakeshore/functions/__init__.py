"""Column expressions shared by the jobs: normalizers, time handling, audit stamps."""
