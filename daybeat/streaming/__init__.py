"""Result tables maintained by Structured Streaming that stay exact however late events arrive."""
