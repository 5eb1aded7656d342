"""Labelled lines that the tagger of personal data learns from.

All people, numbers and addresses are made up. ``{kind|...}`` marks a piece of personal data; everything else is none,
above all the numbers that only look like it.
"""

EXAMPLES = """
Call {phone|555-0142} after six.
Call me at {phone|(212) 555-0187} or write.
Our phone is {phone|212-555-0164}, ask for Ana.
Tel. {phone|030 5550 1234} from nine to five
tel: {phone|0171 555 0199}
Phone {phone|415.555.0133} for details.
Mobile {phone|07700 900 123}, evenings only.
My mobile number is {phone|0151-5550-1177}.
Fax {phone|(020) 7946 0018}.
reach us on {phone|1-800-555-0101} today
ring {phone|01632 960 555} and ask
Telefon: {phone|(089) 555 0166}
teléfono {phone|91 555 01 45} por la tarde
téléphone {phone|01 55 55 01 72} le matin
The number is {phone|+1 (303) 555-0129}.
Or dial {phone|+44 20 7946 0345} from abroad.
Mobile {phone|07700 900456}, any time.
Tel. {phone|0171 5550123} from ten
phone: {phone|2125550143}
Call {phone|5550164} after lunch.
ring me on {phone|02079460123} tonight
Telefon {phone|0895550177}
My number is {phone|01632 960777}.
call {phone|0151 5550166} today or write
Dial {phone|0201 5550188} to book.
Please ring {phone|01632 960222} soon.
call {phone|3125550111} now
Tel. {phone|4155550122} or by post
Tel. {phone|3035550190} today.
My phone is {phone|07700900654} again.
or text {phone|07700900321}, thanks
Write to {email|ana.ruiz@example.com} today.
Mail {email|info@mail.example.org}, we answer.
contact {email|j_lopez@example.net}
email: {email|office (at) example.com}
Send it to {email|kim [at] example.org} please.
Reach {email|lee@example (dot) com} at work.
mail {email|tom [at] example [dot] net} now
Login from {ip|192.0.2.17} failed.
The host {ip|198.51.100.4} is down
blocked {ip|203.0.113.250}: too many requests
address {ip|10.20.30.40} port 8080
Card {card|4000 0012 3456 7899} expires soon.
card number {card|4000001234567899}
Paid with {card|4000-0012-3456-7899}, thanks.
visa {card|4000.0012.3456.7899} on file
credit card {card|5100 0000 1234 5670}
Licensed under the Apache License, Version 2.0.
Licensed under CC BY-NC 4.0.
This is version 3.11.2 of the tool.
General Public License, version 3.
It was built in 1987 and sold in 2004.
The price rose from 1,250.00 to 1,399.99 dollars.
On 2024-05-17 at 12:30 the train left.
Between 12.05.2023 and 14.06.2023 nothing happened.
Pages 120-135 of volume 12.
The population was 3,200,000 in 1990.
Chapter 4, section 2.1, page 77.
ISBN 978-3-16-148410-0
order 100200300 was shipped on 03/04/2021
item no. 5550142 costs 12 euros
The score was 3-2 after 90 minutes.
key = "9f86d081884c7d659a2feaa0c55ad015"
commit 1a2b3c4d5e6f7081 fixed it
Room 101, floor 3, building 12
about 100 000 people and 25 000 cars
a ratio of 0.5 to 1.25 over 10 years
serial 1234-5678-9012
meet @ noon, bring 2 pens
from 8 to 10, then 12 to 14
the years 1914-1918 and 1939-1945
ticket #20391 closed after 14 days
latitude 52.5200, longitude 13.4050
x = 100 + 200 - 300
invoice 2125550 was paid in full
account 4455667788 was closed
The id is 1234567890.
a city of 8804190 people in 2020
The sun is 149600000 km away.
timestamp 1715938200 in the log
The file has 1048576 bytes.
between 12000 15000 and 18000 units
order number 0045512 of the set
product 8801234567 is sold out
twenty 20 or 30 words and 40 more
""".strip().splitlines()
