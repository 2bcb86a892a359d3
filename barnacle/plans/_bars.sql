{{used}},
{{cells}},
{{typed}}
