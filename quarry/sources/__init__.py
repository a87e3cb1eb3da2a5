"""Reading and writing the library's inputs and outputs."""
