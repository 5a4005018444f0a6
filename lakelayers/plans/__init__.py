"""Table specs and the jobs that load tables through their layers and monitor the lake."""
