"""Jobs: operators wired to stored inputs and outputs."""
