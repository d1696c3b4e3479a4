"""DataFrame operators of the text, graph, feed and matrix workloads."""
