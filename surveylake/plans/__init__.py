"""Jobs: each reads the input tables of one folder, composes the operators and
returns its result as a DataFrame (writing layers where the job owns one)."""
