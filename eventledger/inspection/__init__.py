"""The views' intermediate transformations, each run over full tables, for debugging unexpected results."""
