-- The 23 features in their order, and the label after them, with their names in CSV headers.
SELECT position, name, if(position = 24, replace(name, '_', ' '), upper(name)) AS header_name
FROM unnest([
    'limit_bal', 'sex', 'education', 'marriage', 'age',
    'pay_0', 'pay_2', 'pay_3', 'pay_4', 'pay_5', 'pay_6',
    'bill_amt1', 'bill_amt2', 'bill_amt3', 'bill_amt4', 'bill_amt5', 'bill_amt6',
    'pay_amt1', 'pay_amt2', 'pay_amt3', 'pay_amt4', 'pay_amt5', 'pay_amt6',
    'default_payment_next_month'
]) WITH ORDINALITY AS listed (name, position)
