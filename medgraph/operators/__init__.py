"""DataFrame operators: cleaning, merging, mention joins, graph and sales reports."""
