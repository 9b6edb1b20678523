"""Column expressions shared by the operators. All run inside the JVM."""

from kinora.functions.lists import comma_list, literal_dict_number, literal_list, set_cosine

__all__ = ["comma_list", "literal_dict_number", "literal_list", "set_cosine"]
