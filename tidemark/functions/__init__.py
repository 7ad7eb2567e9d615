"""Column expressions shared by the operators: the answer gate, maker-name folding, word
sets and UTC time helpers."""
