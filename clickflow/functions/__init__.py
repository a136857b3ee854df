"""Column expressions shared by batch and streaming jobs.

Everything here builds a ``Column``: it runs inside the JVM, under whole-stage code
generation, and works the same on a static or a streaming DataFrame.
"""
